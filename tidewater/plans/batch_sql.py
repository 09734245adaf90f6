"""Independent SQL for the batch jobs, as DuckDB queries over views named
after the tables (`change_log`, `sale_snapshot`, `cdc_files`). Each states
independently what its job returns and is used to test it; audit columns
whose value is the run time are left out."""

VALID_CHANGES = """
    SELECT * FROM change_log
    WHERE sale_id IS NOT NULL AND cdc_op IN ('c', 'u', 'd')
"""

LATEST_CHANGES = f"""
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sale_id
            ORDER BY _source_modified DESC, _source_file DESC, _ingested_at ASC) AS rn
        FROM ({VALID_CHANGES})
    ) WHERE rn = 1
"""

MERGED_SILVER = f"""
    WITH latest AS ({LATEST_CHANGES})
    SELECT sale_id, customer_id, product_id, event_ts, quantity, price, cdc_op, _ingested_at, _source
    FROM sale_snapshot s
    WHERE s.sale_id IS NULL OR NOT EXISTS (SELECT 1 FROM latest l WHERE l.sale_id = s.sale_id)
    UNION ALL
    SELECT sale_id, customer_id, product_id, event_ts, quantity, price, cdc_op, _ingested_at, 'bronze'
    FROM latest WHERE cdc_op IN ('c', 'u')
"""

REJECTED_CHANGES = """
    SELECT *, CASE WHEN sale_id IS NULL THEN 'null_key' ELSE 'unknown_op' END AS reject_reason
    FROM change_log
    WHERE sale_id IS NULL OR cdc_op IS NULL OR cdc_op NOT IN ('c', 'u', 'd')
"""

UPSERT_CHANGES = "SELECT * FROM change_log WHERE cdc_op IN ('c', 'u')"

NON_NULL_KEY_CHANGES = "SELECT * FROM change_log WHERE sale_id IS NOT NULL"

POSITIVE_CHANGES = "SELECT * FROM change_log WHERE quantity > 0 AND (price > 0 OR isnan(price))"

AUDITED_CHANGES = """
    SELECT *, TIMESTAMPTZ '2026-06-10 00:00:00+00' AS _processed_at, 'bronze' AS _source FROM change_log
"""

MERGE_UPDATES = f"""
    WITH latest AS ({LATEST_CHANGES})
    SELECT sale_id, customer_id, product_id, event_ts, quantity, price, cdc_op FROM latest
    WHERE cdc_op IN ('c', 'u') AND sale_id IN (SELECT sale_id FROM sale_snapshot WHERE sale_id IS NOT NULL)
"""

MERGE_INSERTS = f"""
    WITH latest AS ({LATEST_CHANGES})
    SELECT sale_id, customer_id, product_id, event_ts, quantity, price, cdc_op FROM latest
    WHERE cdc_op IN ('c', 'u') AND sale_id NOT IN (SELECT sale_id FROM sale_snapshot WHERE sale_id IS NOT NULL)
"""

MERGE_DELETES = f"""
    WITH latest AS ({LATEST_CHANGES})
    SELECT l.sale_id, count(*) AS removed_rows FROM latest l JOIN sale_snapshot s ON s.sale_id = l.sale_id
    WHERE l.cdc_op = 'd' GROUP BY l.sale_id
"""

MERGE_DELTAS = f"""
    WITH latest AS ({LATEST_CHANGES})
    SELECT -1 AS sign, s.sale_id, s.customer_id, s.product_id, s.event_ts, s.quantity, s.price
    FROM sale_snapshot s WHERE s.sale_id IN (SELECT sale_id FROM latest)
    UNION ALL
    SELECT 1, sale_id, customer_id, product_id, event_ts, quantity, price FROM latest WHERE cdc_op IN ('c', 'u')
"""

STATE_AS_OF = f"""
    WITH latest AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY sale_id
                ORDER BY _source_modified DESC, _source_file DESC, _ingested_at ASC) AS rn
            FROM ({VALID_CHANGES}) WHERE _ingested_at <= TIMESTAMPTZ '2026-04-15 00:00:00+00'
        ) WHERE rn = 1)
    SELECT sale_id, customer_id, product_id, event_ts, quantity, price, cdc_op
    FROM sale_snapshot s
    WHERE s.sale_id IS NULL OR NOT EXISTS (SELECT 1 FROM latest l WHERE l.sale_id = s.sale_id)
    UNION ALL
    SELECT sale_id, customer_id, product_id, event_ts, quantity, price, cdc_op FROM latest WHERE cdc_op IN ('c', 'u')
"""


def metrics_sql(source: str, group: str = "customer_id", group_expr: str | None = None) -> str:
    """Order count, exact revenue and rounded average per group of a sales
    relation."""
    g = group_expr or group
    return f"""
    WITH base AS (SELECT {g} AS {group}, sale_id, quantity, price FROM ({source})),
    agg AS (
        SELECT {group}, count(DISTINCT sale_id) AS total_orders,
               count(*) FILTER (WHERE quantity IS NOT NULL AND price IS NOT NULL) AS contrib,
               bool_or(quantity IS NOT NULL AND isnan(price)) AS has_nan,
               sum(CAST(quantity AS DECIMAL(38, 0)) * TRY_CAST(price AS DECIMAL(38, 10)))
                   FILTER (WHERE quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)) AS rev
        FROM base GROUP BY {group}),
    units AS (SELECT *, CAST(rev * 10000000000 AS HUGEINT) AS u,
                        CAST(total_orders AS HUGEINT) * 100000000 AS d FROM agg)
    SELECT {group}, total_orders,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE WHEN contrib = 0 THEN NULL ELSE CAST(rev AS DOUBLE) END AS total_revenue,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE WHEN contrib = 0 OR total_orders = 0 THEN NULL
                WHEN u >= 0 THEN CAST((2 * u + d) // (2 * d) AS DOUBLE) / 100
                ELSE -CAST((-2 * u + d) // (2 * d) AS DOUBLE) / 100 END AS avg_order_value
    FROM units
    """


SNAPSHOT_CUSTOMER_METRICS = metrics_sql("SELECT * FROM sale_snapshot")

MERGED_CUSTOMER_METRICS = metrics_sql(MERGED_SILVER)

SALE_DAY = (
    "CASE WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN CAST(try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') AS DATE) END"
)

MERGED_DAILY_METRICS = metrics_sql(MERGED_SILVER, group="sale_date", group_expr=SALE_DAY)

SALE_HISTORY = f"""
    WITH files AS (
        SELECT *, row_number() OVER (PARTITION BY sale_id, _source_modified, _source_file ORDER BY _ingested_at) AS copy
        FROM ({VALID_CHANGES})),
    ordered AS (
        SELECT *, lead(_source_modified) OVER (PARTITION BY sale_id ORDER BY _source_modified, _source_file) AS valid_to
        FROM files WHERE copy = 1)
    SELECT sale_id, customer_id, product_id, event_ts, quantity, price, cdc_op, _source_modified AS valid_from, valid_to,
           valid_to IS NULL AS is_current
    FROM ordered WHERE cdc_op <> 'd'
    UNION ALL
    SELECT s.sale_id, s.customer_id, s.product_id, s.event_ts, s.quantity, s.price, s.cdc_op, NULL, c.first_change,
           c.first_change IS NULL
    FROM sale_snapshot s
    LEFT JOIN (SELECT sale_id, min(_source_modified) AS first_change FROM ({VALID_CHANGES}) GROUP BY sale_id) c
      ON c.sale_id = s.sale_id
"""

# The merge repeated for every sale day, with the changes ingested by its end.
SALES_AT_DAY_END = f"""
    WITH days AS (
        SELECT DISTINCT {SALE_DAY} AS day FROM (SELECT event_ts FROM change_log UNION ALL SELECT event_ts FROM sale_snapshot)),
    latest AS (
        SELECT d.day, v.*, row_number() OVER (
                   PARTITION BY d.day, sale_id ORDER BY _source_modified DESC, _source_file DESC, _ingested_at) AS rn
        FROM days d JOIN ({VALID_CHANGES}) v ON v._ingested_at <= (d.day + INTERVAL 1 DAY) AT TIME ZONE 'UTC'),
    rows_of_day AS (
        SELECT day, sale_id, event_ts, quantity, price FROM latest WHERE rn = 1 AND cdc_op <> 'd'
        UNION ALL
        SELECT d.day, s.sale_id, s.event_ts, s.quantity, s.price FROM days d CROSS JOIN sale_snapshot s
        WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.day = d.day AND l.sale_id = s.sale_id))
    SELECT day AS sale_date, sale_id, quantity, price FROM rows_of_day WHERE {SALE_DAY} = day
"""

RESTATED_DAILY_SALES = f"""
    SELECT sale_date, coalesce(f.total_orders, 0) AS first_orders, f.total_revenue AS first_revenue,
           coalesce(l.total_orders, 0) AS final_orders, l.total_revenue AS final_revenue
    FROM ({metrics_sql(SALES_AT_DAY_END, group="sale_date")}) f
    FULL JOIN ({MERGED_DAILY_METRICS}) l USING (sale_date) WHERE sale_date IS NOT NULL
"""

CLEAN_CHANGES = """
    SELECT * FROM change_log
    WHERE sale_id IS NOT NULL AND event_ts IS NOT NULL AND cdc_op IN ('c', 'u', 'd')
      AND coalesce(regexp_full_match(customer_id, 'C[0-9]+'), true)
      AND coalesce(regexp_full_match(product_id, 'P[0-9]+'), true)
      AND coalesce(quantity >= 1, true) AND coalesce(price >= 1, true)
"""

CLEAN_SILVER = MERGED_SILVER.replace(VALID_CHANGES, CLEAN_CHANGES)

GROUPED_SUMS = """
    SELECT customer_id, sum(quantity) AS sum_quantity,
           CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE
                ELSE CAST(sum(TRY_CAST(price AS DECIMAL(38, 10))) FILTER (WHERE NOT isnan(price)) AS DOUBLE) END AS sum_price
    FROM change_log GROUP BY customer_id
"""

BATCH_CHANGE_SUMMARY = """
    SELECT _ingested_at AS batch_ingested_at, count(*) AS row_count,
           count(*) FILTER (WHERE sale_id IS NOT NULL AND cdc_op = 'c') AS create_count,
           count(*) FILTER (WHERE sale_id IS NOT NULL AND cdc_op = 'u') AS update_count,
           count(*) FILTER (WHERE sale_id IS NOT NULL AND cdc_op = 'd') AS delete_count,
           count(*) FILTER (WHERE sale_id IS NULL OR cdc_op IS NULL OR cdc_op NOT IN ('c', 'u', 'd')) AS invalid_count,
           count(DISTINCT sale_id) FILTER (WHERE sale_id IS NOT NULL AND cdc_op IN ('c', 'u', 'd')) AS key_count
    FROM change_log GROUP BY _ingested_at
"""

DUPLICATE_KEYS = """
    SELECT sale_id, count(*) AS row_count, array_to_string(list_sort(list_distinct(list(cdc_op))), ',') AS ops
    FROM sale_snapshot WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
"""

STALE_CHANGES = f"""
    WITH v AS ({VALID_CHANGES})
    SELECT r.* FROM v r
    WHERE EXISTS (
        SELECT 1 FROM v l WHERE l.sale_id = r.sale_id
          AND (l._source_modified > r._source_modified
               OR (l._source_modified = r._source_modified AND l._source_file > r._source_file))
          AND l._ingested_at < r._ingested_at)
"""

DELETED_SALES = f"""
    WITH latest AS ({LATEST_CHANGES})
    SELECT sale_id, _source_modified AS deleted_at,
           sale_id IN (SELECT sale_id FROM sale_snapshot WHERE sale_id IS NOT NULL) AS in_snapshot
    FROM latest WHERE cdc_op = 'd'
"""

REDELIVERED_CHANGES = """
    SELECT _source_file, count(*) AS copies, count(DISTINCT _ingested_at) AS batches,
           min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
    FROM change_log GROUP BY _source_file HAVING count(*) > 1
"""

OVERWRITTEN_FILES = """
    SELECT path, count(DISTINCT modified) AS versions, min(modified) AS first_modified,
           max(modified) AS last_modified, count(DISTINCT content) > 1 AS content_changed
    FROM cdc_files GROUP BY path HAVING count(DISTINCT modified) > 1
"""

REASSIGNED_SALES = f"""
    WITH latest AS ({LATEST_CHANGES})
    SELECT DISTINCT s.sale_id, s.customer_id AS old_customer_id, l.customer_id AS new_customer_id
    FROM sale_snapshot s JOIN latest l ON l.sale_id = s.sale_id
    WHERE l.cdc_op IN ('c', 'u') AND s.customer_id IS DISTINCT FROM l.customer_id
"""

ROW_COUNTS = """
    SELECT 'cdc_files' AS table_name, count(*) AS row_count FROM cdc_files
    UNION ALL SELECT 'change_log', count(*) FROM change_log
    UNION ALL SELECT 'sale_snapshot', count(*) FROM sale_snapshot
"""

APPROX_ORDERS_EXACT = """
    SELECT customer_id, count(DISTINCT sale_id) AS total_orders FROM sale_snapshot GROUP BY customer_id
"""

FIRST_VERSION_FILES = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified, size, content) AS rn FROM cdc_files
    ) WHERE rn = 1
"""

ORPHAN_CHANGES = f"""
    SELECT * FROM ({VALID_CHANGES}) v
    WHERE cdc_op IN ('u', 'd')
      AND sale_id NOT IN (SELECT sale_id FROM ({VALID_CHANGES}) WHERE cdc_op = 'c')
      AND sale_id NOT IN (SELECT sale_id FROM sale_snapshot WHERE sale_id IS NOT NULL)
"""

INGEST_LAG = """
    SELECT CAST(_ingested_at AS DATE) AS ingest_date, count(*) AS row_count,
           avg(epoch_us(_ingested_at) - epoch_us(_source_modified)) / 1e6 AS avg_lag_seconds,
           max(epoch_us(_ingested_at) - epoch_us(_source_modified)) / 1e6 AS max_lag_seconds
    FROM change_log GROUP BY CAST(_ingested_at AS DATE)
"""


def quality_report_sql(table: str) -> str:
    """The twelve-check report over ``table``: nulls fail not-null checks
    only; set, pattern and range checks test non-null values."""
    checks = [
        (1, "not_null", "cdc_op", "cdc_op IS NULL"),
        (2, "in_set", "cdc_op", "cdc_op IS NOT NULL AND cdc_op NOT IN ('c', 'u', 'd')"),
        (7, "not_null", "sale_id", "sale_id IS NULL"),
        (8, "regex", "customer_id", "customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'C[0-9]+')"),
        (9, "regex", "product_id", "product_id IS NOT NULL AND NOT regexp_full_match(product_id, 'P[0-9]+')"),
        (10, "between", "quantity", "quantity IS NOT NULL AND quantity < 1"),
        (11, "between", "price", "price IS NOT NULL AND price < 1"),
        (12, "not_null", "event_ts", "event_ts IS NULL"),
    ]
    parts = [
        f"SELECT {n} AS check_no, '{kind}' AS check_type, '{col}' AS column_name, count(*) AS element_count, "
        f"count(*) FILTER (WHERE {bad}) AS unexpected_count, count(*) FILTER (WHERE {bad}) = 0 AS success FROM {table}"
        for n, kind, col, bad in checks
    ]
    parts += [
        f"SELECT {n}, 'exists', '{col}', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), true"
        for n, col in ((3, "sale_id"), (4, "customer_id"), (5, "product_id"), (6, "event_ts"))
    ]
    return "\nUNION ALL\n".join(parts)


BRONZE_QUALITY_REPORT = quality_report_sql("change_log")

SNAPSHOT_QUALITY_REPORT = quality_report_sql("sale_snapshot")

CHANGES_WITH_REACH = """
    SELECT c.*, b.newest_before FROM change_log c JOIN (
        SELECT _ingested_at, max(max(_source_modified)) OVER (
            ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
        FROM change_log GROUP BY _ingested_at) b ON b._ingested_at = c._ingested_at
"""

LATE_CHANGES = f"""
    SELECT * EXCLUDE (newest_before) FROM ({CHANGES_WITH_REACH})
    WHERE _source_modified < newest_before - INTERVAL 1 DAY
"""

CHANGES_ON_TIME = f"""
    SELECT * EXCLUDE (newest_before) FROM ({CHANGES_WITH_REACH})
    WHERE sale_id IS NOT NULL AND cdc_op IN ('c', 'u', 'd')
      AND (newest_before IS NULL OR _source_modified >= newest_before - INTERVAL 1 DAY)
"""

SILVER_WITHOUT_LATE_CHANGES = MERGED_SILVER.replace(VALID_CHANGES, CHANGES_ON_TIME)

SILVER_REPAIRS = f"""
    WITH first_per_op AS (
        SELECT *, row_number() OVER (PARTITION BY sale_id, cdc_op ORDER BY _source_modified, _source_file, _ingested_at) AS nr
        FROM ({VALID_CHANGES})),
    applied AS (
        SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY _source_modified DESC, _source_file DESC, _ingested_at) AS back
        FROM first_per_op WHERE nr = 1),
    kept AS (SELECT * FROM applied WHERE back = 1 AND cdc_op <> 'd'),
    wanted AS (SELECT * FROM ({LATEST_CHANGES}) WHERE cdc_op <> 'd')
    SELECT coalesce(w.sale_id, k.sale_id) AS sale_id,
           CASE WHEN w.sale_id IS NULL THEN k.customer_id ELSE w.customer_id END AS customer_id,
           CASE WHEN w.sale_id IS NULL THEN k.product_id ELSE w.product_id END AS product_id,
           CASE WHEN w.sale_id IS NULL THEN k.event_ts ELSE w.event_ts END AS event_ts,
           CASE WHEN w.sale_id IS NULL THEN k.quantity ELSE w.quantity END AS quantity,
           CASE WHEN w.sale_id IS NULL THEN k.price ELSE w.price END AS price,
           CASE WHEN w.sale_id IS NULL THEN 'd' WHEN k.sale_id IS NULL THEN 'c' ELSE 'u' END AS cdc_op
    FROM wanted w FULL JOIN kept k ON k.sale_id = w.sale_id
    WHERE w.sale_id IS NULL OR k.sale_id IS NULL
       OR w.customer_id IS DISTINCT FROM k.customer_id OR w.product_id IS DISTINCT FROM k.product_id
       OR w.event_ts IS DISTINCT FROM k.event_ts OR w.quantity IS DISTINCT FROM k.quantity OR w.price IS DISTINCT FROM k.price
"""

CUSTOMER_COHORTS = f"""
    WITH bought AS (
        SELECT *, date_trunc('month', {SALE_DAY}) AS bought_month FROM ({MERGED_SILVER})
        WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND {SALE_DAY} <> DATE '1970-01-01'),
    members AS (SELECT customer_id, min(bought_month) AS cohort_month FROM bought GROUP BY customer_id),
    sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM members GROUP BY cohort_month)
    SELECT CAST(cohort_month AS DATE) AS cohort_month, datediff('month', cohort_month, bought_month) AS month_no,
           any_value(cohort_customers) AS cohort_customers,
           count(DISTINCT customer_id) AS active_customers, count(DISTINCT sale_id) AS total_orders,
           CASE WHEN bool_or(quantity IS NOT NULL AND isnan(price)) THEN 'NaN'::DOUBLE
                ELSE CAST(sum(CAST(quantity AS DECIMAL(38, 0)) * TRY_CAST(price AS DECIMAL(38, 10)))
                          FILTER (WHERE NOT isnan(price)) AS DOUBLE) END AS total_revenue
    FROM bought JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
    GROUP BY cohort_month, bought_month
"""
