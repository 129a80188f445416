"""Reference SQL (DuckDB dialect) for the property sales analyses, over the raw ``housing`` view."""

_FILLED = """
WITH donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM housing WHERE property_address IS NOT NULL AND parcel_id IS NOT NULL GROUP BY parcel_id
),
filled AS (
  SELECT h.* REPLACE (coalesce(h.property_address, d.donor) AS property_address)
  FROM housing h LEFT JOIN donors d ON h.parcel_id = d.parcel_id
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_date, sale_price, legal_reference
                               ORDER BY unique_id) AS row_num
  FROM filled
)"""

CLEAN_PROPERTY_SALES = f"""{_FILLED}
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference,
       CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant,
       owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath,
       CAST(sale_date AS DATE) AS sale_date_converted,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, 1, strpos(property_address, ',') - 1) ELSE property_address END AS property_street,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_city,
       nullif(string_split(owner_address, ',')[-3], '') AS owner_street,
       nullif(string_split(owner_address, ',')[-2], '') AS owner_city,
       nullif(string_split(owner_address, ',')[-1], '') AS owner_state
FROM numbered WHERE row_num = 1
"""

LIST_DUPLICATES = f"""{_FILLED}
SELECT unique_id, parcel_id, property_address, sale_date, sale_price, legal_reference, CAST(row_num AS INTEGER) AS row_num
FROM numbered WHERE row_num > 1
"""

SIBLING_CANDIDATES = """
SELECT a.unique_id AS a_unique_id, a.parcel_id, b.unique_id AS b_unique_id,
       b.property_address AS b_property_address, b.property_address AS property_address_fix
FROM housing a JOIN housing b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""

VACANCY_COUNTS = """
SELECT 'raw' AS stage, sold_as_vacant, count(*) AS row_count FROM housing GROUP BY sold_as_vacant
UNION ALL
SELECT 'recoded', v, count(*) FROM (
  SELECT CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END AS v FROM housing
) GROUP BY v
"""
