"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents (integer ``doc_id`` and ``text``) or web pages (``page_id``,
``url`` and ``html``). Reporting operators return only their own columns, and filtering operators
preserve the input columns, so additional columns may have any name.

The code is pickled by value: executors need the third-party dependencies, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
