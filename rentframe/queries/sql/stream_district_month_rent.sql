-- uses: clean_leases
SELECT district, lease_date, count(*) AS leases, avg(rent) AS mean_rent, min(rent) AS min_rent,
    max(rent) AS max_rent
FROM clean_leases
GROUP BY district, lease_date
