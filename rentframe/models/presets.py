"""Feature lists and hyperparameter grids for the standard rent studies."""

from rentframe.functions.fields import LANDED, NONLANDED

# lease_quarter and bedrooms are excluded as redundant with month and area, respectively.
# median_psf comes from the same project and quarter as the target rent, and this leakage inflates
# the non-landed scores.
NUMERIC_FEATURES = {
    LANDED: ("area_sqft_formatted", "lease_year", "lease_month", "num_bus_stops"),
    NONLANDED: (
        "area_sqft_formatted",
        "lease_year",
        "lease_month",
        "num_bus_stops",
        "median_psf",
    ),
}
CATEGORICAL_FEATURES = ("district", "property_type")
FEATURE_COLUMNS = {
    name: (*cols, *CATEGORICAL_FEATURES) for name, cols in NUMERIC_FEATURES.items()
}

# A quarter's median isn't published until the quarter is over, so a forecast can't use it.
FORECAST_FEATURES = NUMERIC_FEATURES[LANDED]

# Columns dropped in the ablation study to measure their contribution to the models.
ABLATED_COLUMNS = ("num_bus_stops", "district", "median_psf")

# The reporting CSV has no bus stop counts, and its quartiles are too sparse to use.
REPORTING_FEATURES = {
    LANDED: ("area_sqft_formatted", "lease_year", "lease_month"),
    NONLANDED: ("area_sqft_formatted", "lease_year", "lease_month", "no_of_bedroom"),
}

# Columns checked for collinearity before any model is fitted.
_BASE_EDA_VARIABLES = (
    "rent",
    "area_sqft_formatted",
    "lease_year",
    "lease_month",
    "lease_quarter",
)
REPORTING_VARIABLES = _BASE_EDA_VARIABLES
EDA_VARIABLES = {
    LANDED: (*_BASE_EDA_VARIABLES, "num_bus_stops"),
    NONLANDED: (*_BASE_EDA_VARIABLES, "num_bus_stops", "no_of_bedroom", "median_psf"),
}

NEIGHBOUR_COUNTS = range(1, 15)
SELECTED_NEIGHBOUR_COUNTS = range(2, 15)
TREE_COUNTS = (8, 10, 12, 14)
TOP_FOREST_FEATURES = {LANDED: 15, NONLANDED: 10}

# Features manually selected by analysts from the KNN feature importance ranking.
KNN_SELECTED_FEATURES = {
    LANDED: (
        "area_sqft_formatted",
        "lease_year",
        "lease_month",
        "district_04",
        "district_10",
        "district_15",
        "district_16",
        "district_19",
        "property_type_Semi-Detached House",
        "property_type_Terrace House",
    ),
    NONLANDED: (
        "area_sqft_formatted",
        "lease_year",
        "lease_month",
        "median_psf",
        "district_05",
        "district_16",
        "district_19",
        "district_21",
    ),
}

# Features manually selected by analysts from the forest's feature importance ranking.
FOREST_SELECTED_FEATURES = {
    LANDED: (
        "area_sqft_formatted",
        "lease_year",
        "lease_month",
        "num_bus_stops",
        "district_04",
        "district_10",
        "district_11",
        "property_type_Semi-Detached House",
        "property_type_Terrace House",
    ),
    NONLANDED: (
        "area_sqft_formatted",
        "lease_year",
        "num_bus_stops",
        "median_psf",
        "district_04",
        "district_09",
        "district_10",
    ),
}
