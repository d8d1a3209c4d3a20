-- uses: topic_deliveries, queue_deliveries
WITH deliveries AS (
    SELECT 'topic' AS transport, lane, latency_ms FROM topic_deliveries
    UNION ALL
    SELECT 'queue', lane, latency_ms FROM queue_deliveries
), buckets AS (
    SELECT transport, lane, coalesce(bound, 1::BIGINT << 62) AS below_ms, count(*) AS mails
    FROM deliveries
    ASOF LEFT JOIN (SELECT 1::BIGINT << range AS bound FROM range(63)) ON latency_ms < bound
    GROUP BY ALL
)
SELECT *, sum(mails) OVER (lanes ORDER BY below_ms) / sum(mails) OVER lanes AS cumulative_share
FROM buckets
WINDOW lanes AS (PARTITION BY transport, lane)
