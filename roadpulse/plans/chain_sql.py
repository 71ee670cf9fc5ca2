"""What the jobs in ``chain`` return, as far as it is fixed, in SQL for DuckDB."""

from roadpulse.plans.alerts_sql import TOPIC_ALERTS
from roadpulse.plans.anomalies_sql import TOPIC_ANOMALIES
from roadpulse.plans.shared_sql import (
    FLEET_ORDER,
    MESSAGE_ALERT_CONDITION,
    PUBLISHED_READINGS,
    anomalies_sql,
    enriched_sql,
    epoch_second_sql,
)

# Without msg_value, whose numbers the two engines print differently.
SIGNAL_KEYS = f"""
SELECT 'alert-data' AS topic, event_id AS msg_key, car_id, event_time AS signal_time FROM ({TOPIC_ALERTS})
UNION ALL
SELECT 'anomaly-alerts', car_id || '_' || {epoch_second_sql("window_start")}, car_id, window_start
FROM ({TOPIC_ANOMALIES})
"""

# The part of a live run that does not depend on where batches are cut.
LIVE_ALERT_KEYS = f"""
SELECT event_id AS msg_key, car_id, event_time AS signal_time
FROM {enriched_sql(PUBLISHED_READINGS)} WHERE {MESSAGE_ALERT_CONDITION}
"""

COUNTS_PER_CAR = f"""
WITH published AS {PUBLISHED_READINGS}, matched AS {enriched_sql("published")},
    flagged AS {anomalies_sql("matched", FLEET_ORDER)}
SELECT car_id,
    (SELECT count(*) FROM published WHERE car_id = c.car_id) AS n_published,
    (SELECT count(*) FROM matched WHERE car_id = c.car_id) AS n_enriched,
    (SELECT count(*) FROM matched WHERE car_id = c.car_id AND {MESSAGE_ALERT_CONDITION}) AS n_alerts,
    (SELECT count(*) FROM flagged WHERE car_id = c.car_id) AS n_anomalies
FROM (SELECT DISTINCT car_id FROM cars) c
"""
