"""DuckDB reference queries for the jobs in ``dimensions``."""

from roadpulse.plans.shared_sql import UPDATED_CARS, catalog

LOOKUP_ENTRIES = """
SELECT 'car_models' AS dimension, model_id AS entry_id, car_brand AS brand_name, car_model AS entry_name
FROM car_models
UNION ALL
SELECT 'car_colors', color_id, NULL, color_name FROM car_colors
"""

DISTINCT_CARS = "SELECT DISTINCT car_id, driver_id, car_model, color_id FROM cars"

MERGED_CARS = f"SELECT car_id, driver_id, car_model, color_id FROM {UPDATED_CARS}"

CAR_CATALOG = f"SELECT car_id, driver_id, model_id, color_id, brand_name, model_name, color_name FROM {catalog()}"

CAR_VERSIONS = """
WITH edits AS (
    SELECT * FROM car_changes
    QUALIFY row_number() OVER (PARTITION BY car_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT car_id, driver_id, car_model, color_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY car_id ORDER BY changed_at) AS valid_to
FROM edits QUALIFY NOT removed
UNION ALL
SELECT DISTINCT car_id, driver_id, car_model, color_id, NULL,
    (SELECT min(changed_at) FROM edits WHERE edits.car_id = cars.car_id)
FROM cars
"""

DIMENSION_PROBLEMS = """
WITH different AS (SELECT *, count(*) AS n FROM cars GROUP BY ALL)
SELECT 'repeated_row' AS problem, car_id AS subject_id, CAST(sum(n - 1) AS BIGINT) AS n_rows
FROM different WHERE n > 1 GROUP BY car_id
UNION ALL
SELECT 'conflicting_rows', car_id, count(*) FROM different GROUP BY car_id HAVING count(*) > 1
UNION ALL
SELECT 'missing_driver', car_id, count(*) FROM different WHERE driver_id IS NULL GROUP BY car_id
UNION ALL
SELECT 'unknown_model', car_id, count(*)
FROM different ANTI JOIN car_models ON different.car_model = model_id GROUP BY car_id
UNION ALL
SELECT 'unknown_color', car_id, count(*) FROM different ANTI JOIN car_colors USING (color_id) GROUP BY car_id
UNION ALL
SELECT 'unused_model', model_id, 0 FROM car_models ANTI JOIN cars ON cars.car_model = model_id
UNION ALL
SELECT 'unused_color', color_id, 0 FROM car_colors ANTI JOIN cars USING (color_id)
"""

CAR_POOLS = """
WITH RECURSIVE links AS (
    SELECT car_id, driver_id FROM cars UNION SELECT car_id, driver_id FROM car_changes WHERE NOT removed
), reached AS (
    SELECT car_id, car_id AS origin FROM links
    UNION
    SELECT there.car_id, origin
    FROM reached JOIN links here USING (car_id) JOIN links there USING (driver_id)
    WHERE there.car_id > origin
), members AS (
    SELECT car_id, min(origin) AS group_id FROM reached GROUP BY car_id
), pools AS (
    SELECT group_id, count(DISTINCT car_id) AS n_cars, count(DISTINCT driver_id) AS n_drivers
    FROM members JOIN links USING (car_id) GROUP BY group_id
)
SELECT car_id, group_id, n_cars, n_drivers FROM members JOIN pools USING (group_id)
"""
