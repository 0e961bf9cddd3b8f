-- uses: usable_model_rows
WITH means AS (
    SELECT segment, project, street, count(*) AS n, avg(area_sqft_formatted) AS ma,
        avg(lease_year) AS my, avg(lease_month) AS mm, avg(ln(rent)) AS mr
    FROM usable_model_rows WHERE split = 'train' GROUP BY ALL),
joined AS (
    SELECT r.*, ma, my, mm, mr, area_sqft_formatted - ma AS a, lease_year - my AS b,
        lease_month - mm AS c, ln(rent) - mr AS t
    FROM usable_model_rows r LEFT JOIN means m ON r.segment = m.segment
        AND r.project IS NOT DISTINCT FROM m.project AND r.street IS NOT DISTINCT FROM m.street),
products AS (
    SELECT segment, sum(a * a) AS aa, sum(a * b) AS ab, sum(a * c) AS ac, sum(b * b) AS bb,
        sum(b * c) AS bc, sum(c * c) AS cc, sum(a * t) AS ta, sum(b * t) AS tb, sum(c * t) AS tc,
        avg(ma) AS ga, avg(my) AS gy, avg(mm) AS gm, avg(mr) AS gr
    FROM joined WHERE split = 'train' GROUP BY segment),
-- Cramer's rule, which needs the slopes to be unique.
slopes AS (
    SELECT segment, bb * cc - bc * bc AS iaa, ac * bc - ab * cc AS iab, ab * bc - ac * bb AS iac,
        aa * cc - ac * ac AS ibb, ab * ac - aa * bc AS ibc, aa * bb - ab * ab AS icc,
        aa * iaa + ab * iab + ac * iac AS determinant,
        (iaa * ta + iab * tb + iac * tc) / determinant AS area_slope,
        (iab * ta + ibb * tb + ibc * tc) / determinant AS year_slope,
        (iac * ta + ibc * tb + icc * tc) / determinant AS month_slope,
        gr - area_slope * ga - year_slope * gy - month_slope * gm AS typical
    FROM products),
scored AS (
    SELECT *,
        coalesce(mr - area_slope * ma - year_slope * my - month_slope * mm, typical) AS own,
        abs(rent - exp(own + area_slope * area_sqft_formatted + year_slope * lease_year
            + month_slope * lease_month)) AS miss
    FROM joined JOIN slopes USING (segment))
SELECT segment, project, street, count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows, exp(own - typical) AS premium,
    area_slope, year_slope, month_slope,
    if(avg(miss) FILTER (split = 'test') < 0.0001, 0, avg(miss) FILTER (split = 'test')) AS test_mae
FROM scored GROUP BY segment, project, street, own, typical, area_slope, year_slope, month_slope
