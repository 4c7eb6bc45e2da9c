"""DuckDB statements of what jobs return, over the raw tables registered as views under
their names. Tests compare each job's result with its statement.

Statements are composed from shared fragments (date parsing, payload decoding, the
silver and gold datasets), so each public constant is one complete query.
"""

from __future__ import annotations


def _ts(col: str, us: bool = True, iso_t: bool = True) -> str:
    """Timestamp from date text: ISO date, ISO date-time (space or T), M/d/yyyy; else NULL."""
    parts = [
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d')",
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S')",
    ]
    if iso_t:
        parts.append(
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S')"
        )
    if us:
        parts.append(f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({col}, '%m/%d/%Y')")
    return "(CASE " + " ".join(parts) + " END)"


def _int_text(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS INTEGER) END)"


def _jstr(field: str) -> str:
    return f"(CASE WHEN _obj AND try(json_type(_j, '$.{field}')) = 'VARCHAR' THEN try(json_extract_string(_j, '$.{field}')) END)"


def _jint(field: str, sql_type: str) -> str:
    return (
        f"(CASE WHEN _obj AND try(json_type(_j, '$.{field}')) IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(try(json_extract_string(_j, '$.{field}')) AS {sql_type}) END)"
    )


def _messages(topic: str) -> str:
    return f"""
    SELECT *, coalesce(json_valid(_j) AND try(json_type(_j)) = 'OBJECT', false) AS _obj FROM (
      SELECT *, try(decode(value)) AS _j FROM (
        SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages WHERE topic = '{topic}'))"""


_ORDERS = f"""
orders AS (
  SELECT CAST(key AS VARCHAR) AS record_key, {_jstr('order_id')} AS order_id, {_jstr('transaction_date')} AS transaction_date,
         {_jstr('stock_date')} AS stock_date, {_jint('product_id', 'BIGINT')} AS product_id,
         {_jint('customer_id', 'BIGINT')} AS customer_id, {_jint('store_id', 'BIGINT')} AS store_id,
         {_jint('quantity', 'INTEGER')} AS quantity, "timestamp" AS kafka_timestamp, topic AS _source
  FROM ({_messages('order-stream-v2')}))"""

_INVENTORY = f"""
inventory AS (
  SELECT CAST(key AS VARCHAR) AS record_key, {_jstr('inventory_date')} AS inventory_date, {_jstr('stock_date')} AS stock_date,
         {_jint('store_id', 'BIGINT')} AS store_id, {_jint('product_id', 'BIGINT')} AS product_id,
         {_jint('stock_on_hand', 'INTEGER')} AS stock_on_hand, {_jint('reorder_flag', 'INTEGER')} AS reorder_flag,
         "timestamp" AS kafka_timestamp, topic AS _source, "partition" AS _partition, "offset" AS _offset
  FROM ({_messages('inventory-stream-v2')}))"""

_STAGED = f"""
{_ORDERS},
unified AS (
  SELECT concat_ws('-', 'batch', CAST(store_id AS VARCHAR), CAST(customer_id AS VARCHAR), CAST(product_id AS VARCHAR),
                   transaction_date) AS transaction_id,
         CAST(customer_id AS VARCHAR) AS customer_id, CAST(product_id AS VARCHAR) AS product_id,
         CAST(store_id AS VARCHAR) AS store_id, {_int_text('quantity')} AS quantity,
         {_ts('transaction_date')} AS transaction_date, 'BATCH_CSV' AS source_type
  FROM raw_transactions
  UNION ALL
  SELECT order_id, CAST(customer_id AS VARCHAR), CAST(product_id AS VARCHAR), CAST(store_id AS VARCHAR), quantity,
         {_ts('transaction_date')}, 'KAFKA_STREAM'
  FROM orders),
staged AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY quantity DESC NULLS LAST,
      transaction_date ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST,
      source_type) AS _rn
    FROM unified) WHERE _rn = 1),
silver_transactions AS (SELECT * FROM staged WHERE transaction_id IS NOT NULL AND coalesce(quantity > 0, false))"""

_STORES = """
stores1 AS (SELECT * FROM raw_stores QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY _ingestion_timestamp DESC,
  region_id ASC NULLS FIRST, store_type ASC NULLS FIRST, store_name ASC NULLS FIRST, store_city ASC NULLS FIRST,
  store_state ASC NULLS FIRST, store_country ASC NULLS FIRST, total_sqft ASC NULLS FIRST, grocery_sqft ASC NULLS FIRST,
  _source_file ASC NULLS FIRST) = 1),
regions1 AS (SELECT * FROM raw_regions QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY _ingestion_timestamp DESC,
  sales_region ASC NULLS FIRST, sales_district ASC NULLS FIRST, _source_file ASC NULLS FIRST) = 1),
dim_stores AS (
  SELECT CAST(s.store_id AS VARCHAR) AS store_id, CAST(s.region_id AS VARCHAR) AS region_id, s.store_type, s.store_name,
         s.store_city, s.store_state, s.store_country, r.sales_region, r.sales_district,
         TRY_CAST(s.total_sqft AS INTEGER) AS total_sqft, TRY_CAST(s.grocery_sqft AS INTEGER) AS grocery_sqft
  FROM stores1 s LEFT JOIN regions1 r ON s.region_id = r.region_id)"""


def _scd2(name: str, source: str, key: str, tracked: list[str], others: list[str], drop_null_key: bool = True) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in tracked + others)
    where = f"WHERE {key} IS NOT NULL" if drop_null_key else ""
    same = " AND ".join(f"(lag({c}) OVER w IS NOT DISTINCT FROM {c})" for c in tracked)
    return f"""
{name}_one AS (SELECT * FROM {source} {where}
  QUALIFY row_number() OVER (PARTITION BY {key}, _ingestion_timestamp ORDER BY {order}) = 1),
{name}_flag AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1 WHEN {same} THEN 0 ELSE 1 END AS _opens
  FROM {name}_one WINDOW w AS (PARTITION BY {key} ORDER BY _ingestion_timestamp)),
{name}_ver AS (SELECT *, sum(_opens) OVER (PARTITION BY {key} ORDER BY _ingestion_timestamp ROWS UNBOUNDED PRECEDING) AS _v
  FROM {name}_flag),
{name}_span AS (SELECT {key}, _v, min(_ingestion_timestamp) AS _start, max(_ingestion_timestamp) AS _last
  FROM {name}_ver GROUP BY {key}, _v),
{name} AS (
  SELECT v.* EXCLUDE (_opens, _v), s._start AS __START_AT,
         lead(s._start) OVER (PARTITION BY v.{key} ORDER BY s._start) AS __END_AT
  FROM {name}_ver v JOIN {name}_span s ON v.{key} IS NOT DISTINCT FROM s.{key} AND v._v = s._v
    AND v._ingestion_timestamp = s._last)"""


_CUSTOMER_TRACKED = ["customer_address", "customer_city", "customer_state_province", "marital_status", "yearly_income", "member_card"]
_CUSTOMER_OTHERS = ["first_name", "last_name", "customer_postal_code", "customer_country", "birthdate", "gender",
                    "total_children", "email", "phone", "_source_system"]
_PRODUCT_TRACKED = ["product_retail_price", "product_cost"]
_PRODUCT_OTHERS = ["product_name", "product_brand", "product_sku", "product_weight", "_source_system"]

_CUSTOMERS = _scd2("silver_customers", "raw_customers", "customer_id", _CUSTOMER_TRACKED, _CUSTOMER_OTHERS)
_PRODUCTS = _scd2("silver_products", "raw_products", "product_id", _PRODUCT_TRACKED, _PRODUCT_OTHERS)

_DIMS = f"""
{_CUSTOMERS},
{_PRODUCTS},
dim_customers AS (SELECT * REPLACE (CAST(customer_id AS VARCHAR) AS customer_id) FROM silver_customers WHERE __END_AT IS NULL),
dim_products AS (SELECT * REPLACE (CAST(product_id AS VARCHAR) AS product_id) FROM silver_products WHERE __END_AT IS NULL),
{_STORES}"""

_FACT_SALES = f"""
{_STAGED},
{_DIMS},
fact_sales AS (
  SELECT t.transaction_id, t.customer_id, t.product_id, t.store_id, t.quantity, t.transaction_date,
         s.store_country, s.sales_region AS data_region,
         t.quantity * p.product_retail_price AS total_revenue,
         t.quantity * p.product_retail_price - t.quantity * p.product_cost AS total_profit
  FROM silver_transactions t JOIN dim_products p ON t.product_id = p.product_id
  LEFT JOIN dim_stores s ON t.store_id = s.store_id)"""

_RETURNS = f"""
mapped_returns AS (SELECT DISTINCT {_ts('return_date')} AS return_date, CAST(product_id AS VARCHAR) AS product_id,
  CAST(store_id AS VARCHAR) AS store_id, {_int_text('quantity')} AS quantity FROM raw_returns),
silver_returns AS (SELECT * FROM mapped_returns WHERE coalesce(quantity > 0, false))"""

_SILVER_INVENTORY = f"""
{_INVENTORY},
inv_typed AS (SELECT {_ts('inventory_date')} AS inventory_date, CAST(store_id AS VARCHAR) AS store_id,
  CAST(product_id AS VARCHAR) AS product_id, stock_on_hand, reorder_flag, kafka_timestamp, _partition, _offset FROM inventory),
silver_inventory AS (
  SELECT inventory_date, store_id, product_id, stock_on_hand, reorder_flag FROM inv_typed
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id, inventory_date
                             ORDER BY kafka_timestamp DESC, _partition DESC, _offset DESC) = 1)"""


def _dec_sum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38, 10))) AS DOUBLE)"


def _month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS TIMESTAMP)"


_STATE = "json_extract_string(details, '$.pipeline_state_change.state')"
_EVENTS = "events AS (SELECT DISTINCT ON (id) * FROM run_events)"
_ROWS = ("(CASE WHEN try(json_type(details, '$.flow_progress.metrics.num_output_rows')) IN ('BIGINT', 'UBIGINT') "
         "THEN TRY_CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) END)")

_VOCAB = """
vocab(tag_name, allowed_value) AS (VALUES ('classification', 'PII'), ('classification', 'Financial'),
  ('classification', 'Public'), ('data_country', 'USA'), ('data_country', 'Canada'), ('data_country', 'Mexico'),
  ('owner_team', 'Analytics'), ('owner_team', 'DataEngineering'), ('data_sensitivity', 'low'),
  ('data_sensitivity', 'medium'), ('data_sensitivity', 'high'), ('data_sensitivity', 'critical')),
accepted AS (SELECT t.* FROM object_tags t SEMI JOIN vocab v ON t.tag_name = v.tag_name AND t.tag_value = v.allowed_value),
effective AS (SELECT catalog_name, schema_name, table_name, column_name, tag_name, tag_value, set_at FROM accepted
  QUALIFY row_number() OVER (PARTITION BY catalog_name, schema_name, table_name, column_name, tag_name
                             ORDER BY set_at DESC, tag_value DESC) = 1),
eff_obj AS (SELECT schema_name, table_name, column_name, tag_name, tag_value FROM accepted
  QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, column_name, tag_name
                             ORDER BY set_at DESC, tag_value DESC) = 1)"""

STAGED_TRANSACTIONS_SQL = f"WITH {_STAGED} SELECT * FROM staged"
SILVER_TRANSACTIONS_SQL = f"WITH {_STAGED} SELECT * FROM silver_transactions"
SILVER_STORES_SQL = f"WITH {_STORES} SELECT * FROM dim_stores"
SILVER_RETURNS_SQL = f"WITH {_RETURNS} SELECT * FROM silver_returns"
SILVER_INVENTORY_SQL = f"WITH {_SILVER_INVENTORY} SELECT * FROM silver_inventory"
SILVER_CUSTOMERS_SQL = f"WITH {_CUSTOMERS} SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = f"WITH {_PRODUCTS} SELECT * FROM silver_products"
STORE_HISTORY_SQL = "WITH " + _scd2(
    "store_history", "raw_stores", "store_id", ["region_id", "store_type", "total_sqft", "grocery_sqft"],
    ["store_name", "store_city", "store_state", "store_country", "_source_file"], drop_null_key=False,
) + " SELECT * FROM store_history"
DIM_CUSTOMERS_SQL = f"WITH {_DIMS} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {_DIMS} SELECT * FROM dim_products"
DIM_STORES_SQL = SILVER_STORES_SQL
DIM_CALENDAR_SQL = "SELECT * FROM raw_calendar"
FACT_SALES_SQL = f"WITH {_FACT_SALES} SELECT * FROM fact_sales"
FACT_RETURNS_SQL = f"""WITH {_DIMS}, {_RETURNS}
SELECT r.return_date, r.store_id, r.product_id, r.quantity AS returned_quantity, r.quantity * p.product_cost AS total_return_cost,
       s.store_country, s.sales_region AS data_region
FROM silver_returns r JOIN dim_products p ON r.product_id = p.product_id LEFT JOIN dim_stores s ON r.store_id = s.store_id"""
FACT_INVENTORY_SNAPSHOT_SQL = f"""WITH {_DIMS}, {_SILVER_INVENTORY}
SELECT i.inventory_date, i.store_id, i.product_id, i.stock_on_hand, i.reorder_flag, p.product_name, s.store_country,
       s.sales_region AS data_region
FROM silver_inventory i JOIN dim_products p ON i.product_id = p.product_id LEFT JOIN dim_stores s ON i.store_id = s.store_id"""
_IN_FORCE = """CASE WHEN t.transaction_date IS NULL THEN {v}.__END_AT IS NULL
  ELSE (t.transaction_date >= {v}.__START_AT OR {v}._first) AND ({v}.__END_AT IS NULL OR t.transaction_date < {v}.__END_AT) END"""
SALES_AS_SOLD_SQL = f"""WITH {_STAGED}, {_CUSTOMERS}, {_PRODUCTS},
p AS (SELECT *, __START_AT = min(__START_AT) OVER (PARTITION BY product_id) AS _first,
        last_value(product_retail_price) OVER (PARTITION BY product_id ORDER BY __START_AT
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS price_now FROM silver_products),
c AS (SELECT *, __START_AT = min(__START_AT) OVER (PARTITION BY customer_id) AS _first FROM silver_customers)
SELECT t.transaction_id, t.customer_id, t.product_id, t.store_id, t.quantity, t.transaction_date,
       p.product_retail_price AS price_at_sale, p.product_cost AS cost_at_sale, t.quantity * p.product_retail_price AS revenue_at_sale,
       t.quantity * p.product_retail_price - t.quantity * p.product_cost AS profit_at_sale,
       t.quantity * p.price_now AS current_revenue, c.member_card AS member_card_at_sale
FROM silver_transactions t
JOIN p ON CAST(p.product_id AS VARCHAR) = t.product_id AND {_IN_FORCE.format(v='p')}
LEFT JOIN c ON CAST(c.customer_id AS VARCHAR) = t.customer_id AND {_IN_FORCE.format(v='c')}"""
STOCK_COVER_SQL = f"""WITH {_FACT_SALES}, {_SILVER_INVENTORY},
latest AS (SELECT i.* FROM silver_inventory i JOIN dim_products USING (product_id)
  QUALIFY row_number() OVER (PARTITION BY i.store_id, i.product_id ORDER BY i.inventory_date DESC NULLS LAST) = 1),
counted AS (SELECT l.*, coalesce((SELECT sum(f.quantity) FROM fact_sales f
    WHERE f.store_id IS NOT DISTINCT FROM l.store_id AND f.product_id = l.product_id
      AND f.transaction_date > l.inventory_date - INTERVAL 90 DAY AND f.transaction_date <= l.inventory_date), 0) AS sold FROM latest l)
SELECT store_id, product_id, inventory_date, stock_on_hand, reorder_flag, CAST(sold AS BIGINT) AS units_sold,
       CASE WHEN sold > 0 THEN stock_on_hand * 90.0::DOUBLE / sold END AS days_of_cover FROM counted"""
SALES_LOAD_RECONCILIATION_SQL = f"""WITH {_FACT_SALES},
landed AS (
  SELECT _source_file AS source, concat_ws('-', 'batch', CAST(store_id AS VARCHAR), CAST(customer_id AS VARCHAR),
         CAST(product_id AS VARCHAR), transaction_date) AS id FROM raw_transactions
  UNION ALL SELECT 'order-stream-v2', order_id FROM orders),
traced AS (SELECT source, id, id IN (SELECT transaction_id FROM fact_sales) AS published,
  id IN (SELECT transaction_id FROM silver_transactions) AS valid FROM landed)
SELECT source, count(*) AS rows_landed, count(*) FILTER (published) AS published,
       count(*) FILTER (NOT coalesce(valid, false)) AS quarantined, count(*) FILTER (valid AND NOT published) AS no_product,
       count(*) - count(DISTINCT id) - max(CAST(id IS NULL AS INTEGER)) AS repeats
FROM traced GROUP BY source"""
REVENUE_BY_REGION_SQL = f"""WITH {_FACT_SALES}
SELECT data_region, count(*) AS transactions, {_dec_sum('total_revenue')} AS revenue, {_dec_sum('total_profit')} AS profit
FROM fact_sales GROUP BY data_region"""
SALES_BY_STORE_MONTH_SQL = f"""WITH {_FACT_SALES}
SELECT store_id, {_month('transaction_date')} AS month, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       {_dec_sum('total_revenue')} AS revenue, {_dec_sum('total_profit')} AS profit
FROM fact_sales GROUP BY ALL"""
TOP_PRODUCTS_BY_REGION_SQL = f"""WITH {_FACT_SALES},
per AS (SELECT data_region, product_id, {_dec_sum('total_revenue')} AS revenue FROM fact_sales GROUP BY ALL)
SELECT data_region, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY data_region ORDER BY revenue DESC NULLS LAST, product_id) AS rank FROM per)
WHERE rank <= 10"""
RETURN_RATE_BY_PRODUCT_SQL = f"""WITH {_FACT_SALES}, {_RETURNS},
fr AS (SELECT r.product_id, r.quantity FROM silver_returns r JOIN dim_products p ON r.product_id = p.product_id),
sold AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS s FROM fact_sales GROUP BY 1),
ret AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS r FROM fr GROUP BY 1)
SELECT coalesce(sold.product_id, ret.product_id) AS product_id, coalesce(s, 0) AS sold_units, coalesce(r, 0) AS returned_units,
       CASE WHEN coalesce(s, 0) <> 0 THEN coalesce(r, 0) / coalesce(s, 0) END AS return_rate
FROM sold FULL OUTER JOIN ret ON sold.product_id = ret.product_id"""
REORDER_ALERTS_SQL = f"""WITH {_DIMS}, {_SILVER_INVENTORY},
f AS (SELECT i.* FROM silver_inventory i JOIN dim_products p ON i.product_id = p.product_id)
SELECT store_id, inventory_date, count(*) AS products, count(*) FILTER (WHERE reorder_flag = 1) AS flagged,
       CAST(sum(stock_on_hand) AS BIGINT) AS stock_on_hand
FROM f GROUP BY ALL"""
CUSTOMER_SALES_SUMMARY_SQL = f"""WITH {_FACT_SALES},
per AS (SELECT customer_id, count(*) AS transactions, {_dec_sum('total_revenue')} AS revenue FROM fact_sales GROUP BY 1)
SELECT per.customer_id, c.member_card, per.transactions, per.revenue FROM per LEFT JOIN dim_customers c ON per.customer_id = c.customer_id"""
SALES_BY_DAY_OF_WEEK_SQL = f"""WITH {_FACT_SALES},
cal0 AS (SELECT CAST({_ts('calendar_date', iso_t=False)} AS DATE) AS d, calendar_year, day_of_week FROM raw_calendar
        WHERE regexp_full_match(calendar_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')),
cal AS (SELECT d, calendar_year, day_of_week FROM cal0 WHERE d IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY d ORDER BY calendar_year ASC NULLS LAST, day_of_week ASC NULLS LAST) = 1)
SELECT cal.calendar_year, cal.day_of_week, count(*) AS transactions, {_dec_sum('total_revenue')} AS revenue
FROM fact_sales f JOIN cal ON CAST(f.transaction_date AS DATE) = cal.d GROUP BY ALL"""
ORPHAN_TRANSACTIONS_REPORT_SQL = f"""WITH {_FACT_SALES}
SELECT t.source_type, count(*) AS valid,
  count(*) FILTER (WHERE p.product_id IS NULL) AS dropped_unknown_product,
  count(*) FILTER (WHERE p.product_id IS NOT NULL AND s.store_id IS NULL) AS unknown_store,
  count(*) FILTER (WHERE p.product_id IS NOT NULL AND s.store_id IS NOT NULL AND s.sales_region IS NULL) AS no_region
FROM silver_transactions t LEFT JOIN dim_products p ON t.product_id = p.product_id
LEFT JOIN dim_stores s ON t.store_id = s.store_id GROUP BY 1"""
UNMATCHED_COUNTRY_STORES_SQL = f"""WITH {_STORES}
SELECT store_id, store_country, CASE lower(trim(store_country)) WHEN 'usa' THEN 'USA' WHEN 'canada' THEN 'Canada'
  WHEN 'mexico' THEN 'Mexico' END AS suggested_country
FROM dim_stores WHERE store_country IS NULL OR store_country NOT IN ('USA', 'Canada', 'Mexico')"""
BRONZE_ROW_COUNTS_SQL = """
SELECT 'raw_transactions' AS table_name, count(*) AS row_count FROM raw_transactions
UNION ALL SELECT 'raw_returns', count(*) FROM raw_returns
UNION ALL SELECT 'raw_stores', count(*) FROM raw_stores
UNION ALL SELECT 'raw_regions', count(*) FROM raw_regions
UNION ALL SELECT 'raw_calendar', count(*) FROM raw_calendar
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'topic_messages:order-stream-v2', count(*) FROM topic_messages WHERE topic = 'order-stream-v2'
UNION ALL SELECT 'topic_messages:inventory-stream-v2', count(*) FROM topic_messages WHERE topic = 'inventory-stream-v2'"""
DUPLICATE_DELIVERY_REPORT_SQL = """
WITH rows AS (SELECT topic, count(*) AS log_rows FROM topic_messages GROUP BY 1),
msgs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, value FROM topic_messages),
per AS (SELECT topic, count(*) AS messages, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_payloads
        FROM msgs GROUP BY 1)
SELECT rows.topic, log_rows, messages, distinct_payloads, messages - distinct_payloads AS redeliveries
FROM rows JOIN per ON rows.topic = per.topic"""
LATE_MESSAGE_REPORT_SQL = f"""WITH {_ORDERS}, {_INVENTORY},
both_ AS (SELECT _source, kafka_timestamp, transaction_date AS t FROM orders
          UNION ALL SELECT _source, kafka_timestamp, inventory_date FROM inventory),
d AS (SELECT _source, {_ts('t', us=False)} AS b, kafka_timestamp FROM both_),
l AS (SELECT _source, b, date_diff('day', CAST(b AS DATE), CAST(kafka_timestamp AS DATE)) AS days FROM d)
SELECT _source AS topic, CASE WHEN b IS NULL THEN 'unknown' WHEN days < 0 THEN 'early' WHEN days = 0 THEN '0'
  WHEN days <= 2 THEN '1-2' WHEN days <= 7 THEN '3-7' WHEN days <= 30 THEN '8-30' ELSE '>30' END AS bucket,
  count(*) AS messages FROM l GROUP BY ALL"""


def _format_class(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN 'null' "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL THEN 'iso_date' "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND try_strptime({col}, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_datetime' "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({col}, '%m/%d/%Y') IS NOT NULL "
        f"THEN 'us_date' ELSE 'unparseable' END"
    )


DATE_FORMAT_PROFILE_SQL = f"""
SELECT table_name, column_name, format_class, count(*) AS rows FROM (
  SELECT 'raw_transactions' AS table_name, 'transaction_date' AS column_name, {_format_class('transaction_date')} AS format_class
  FROM raw_transactions
  UNION ALL SELECT 'raw_transactions', 'stock_date', {_format_class('stock_date')} FROM raw_transactions
  UNION ALL SELECT 'raw_returns', 'return_date', {_format_class('return_date')} FROM raw_returns) GROUP BY ALL"""
EXPECTATION_METRICS_SQL = f"""WITH {_STAGED}, {_RETURNS}
SELECT 'silver_transactions' AS dataset, 'valid_id' AS rule_name, 'transaction_id IS NOT NULL' AS predicate,
  count(*) FILTER (WHERE transaction_id IS NOT NULL) AS passed_records, count(*) FILTER (WHERE transaction_id IS NULL) AS failed_records
FROM staged
UNION ALL SELECT 'silver_transactions', 'valid_quantity', 'quantity > 0', count(*) FILTER (WHERE coalesce(quantity > 0, false)),
  count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) FROM staged
UNION ALL SELECT 'silver_returns', 'valid_quantity', 'quantity > 0', count(*) FILTER (WHERE coalesce(quantity > 0, false)),
  count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) FROM mapped_returns
UNION ALL SELECT 'silver_customers', 'valid_id', 'customer_id IS NOT NULL', count(customer_id), count(*) - count(customer_id)
  FROM raw_customers
UNION ALL SELECT 'silver_products', 'valid_id', 'product_id IS NOT NULL', count(product_id), count(*) - count(product_id)
  FROM raw_products"""
QUARANTINE_SUMMARY_SQL = f"""WITH {_STAGED},
q AS (SELECT source_type, concat_ws('; ',
        CASE WHEN transaction_id IS NULL THEN 'Failed expectation: transaction_id IS NOT NULL' END,
        CASE WHEN NOT coalesce(quantity > 0, false) THEN 'Failed expectation: quantity > 0' END) AS quarantine_reasons
      FROM staged WHERE transaction_id IS NULL OR NOT coalesce(quantity > 0, false)),
tot AS (SELECT source_type, count(*) AS n FROM staged GROUP BY 1)
SELECT q.source_type, quarantine_reasons, count(*) AS rows, CAST(count(*) AS DOUBLE) / any_value(tot.n) AS share
FROM q JOIN tot ON q.source_type = tot.source_type GROUP BY 1, 2"""
CUSTOMERS_AS_OF_SQL = f"""WITH {_CUSTOMERS}
SELECT * FROM silver_customers WHERE __START_AT <= TIMESTAMP '2026-03-15 00:00:00'
  AND (__END_AT IS NULL OR TIMESTAMP '2026-03-15 00:00:00' < __END_AT)"""
PRODUCT_PRICE_SUMMARY_SQL = f"""WITH {_PRODUCTS}
SELECT product_id, count(*) AS versions, arg_min_null(product_retail_price, __START_AT) AS first_price,
  max(product_retail_price) FILTER (WHERE __END_AT IS NULL) AS current_price,
  min(product_retail_price) AS min_price, max(product_retail_price) AS max_price
FROM silver_products GROUP BY 1"""
HISTORY_LOAD_ACTIVITY_SQL = f"""WITH {_CUSTOMERS}, {_PRODUCTS},
v AS (SELECT 'customers' AS entity, __START_AT, __START_AT = min(__START_AT) OVER (PARTITION BY customer_id) AS first
      FROM silver_customers
      UNION ALL SELECT 'products', __START_AT, __START_AT = min(__START_AT) OVER (PARTITION BY product_id) FROM silver_products)
SELECT entity, __START_AT AS load_time, count(*) FILTER (WHERE first) AS new_keys, count(*) FILTER (WHERE NOT first) AS changed_keys
FROM v GROUP BY 1, 2"""
TAG_ASSIGNMENT_SQL = f"WITH {_VOCAB} SELECT * FROM effective"
TAG_COMPLIANCE_AUDIT_SQL = f"""WITH {_VOCAB},
t AS (SELECT DISTINCT table_name FROM catalog_objects WHERE table_schema = 'gold' AND object_type NOT IN ('FUNCTION', 'POLICY')
      AND table_name NOT LIKE '\\_\\_materialization%' ESCAPE '\\' AND table_name NOT LIKE 'event\\_log%' ESCAPE '\\'),
tg AS (SELECT table_name, tag_name, tag_value FROM eff_obj WHERE schema_name = 'gold' AND column_name IS NULL)
SELECT t.table_name, coalesce(o.tag_value, 'MISSING') AS owner_team_status, coalesce(d.tag_value, 'MISSING') AS data_sensitivity_status
FROM t LEFT JOIN tg o ON o.table_name = t.table_name AND o.tag_name = 'owner_team'
LEFT JOIN tg d ON d.table_name = t.table_name AND d.tag_name = 'data_sensitivity'
WHERE o.tag_value IS NULL OR d.tag_value IS NULL ORDER BY t.table_name"""
PII_TAG_COVERAGE_SQL = f"""WITH {_VOCAB},
expected(schema_name, table_name, column_name) AS (VALUES ('bronze', 'raw_customers', 'customer_address'),
  ('silver', 'silver_customers', 'customer_address'), ('gold', 'dim_customers', 'customer_address'))
SELECT e.* FROM expected e ANTI JOIN eff_obj t ON e.schema_name = t.schema_name AND e.table_name = t.table_name
  AND e.column_name = t.column_name AND t.tag_name = 'classification' AND t.tag_value = 'PII'"""
REQUIRED_OBJECTS_CHECK_SQL = """
WITH req(kind, name) AS (VALUES ('policy', 'pii_column_mask'), ('policy', 'region_row_filter'), ('function', 'mask_pii_fn'),
  ('function', 'filter_by_region_fn'), ('column', 'log_id'), ('column', 'pipeline_name'), ('column', 'execution_status'),
  ('column', 'start_time'), ('column', 'log_timestamp')),
present AS (SELECT lower(object_type) AS kind, table_name AS name FROM catalog_objects WHERE object_type IN ('POLICY', 'FUNCTION')
  UNION SELECT 'column', column_name FROM catalog_objects WHERE table_schema = 'audit' AND table_name = 'audit_logs')
SELECT * FROM req ANTI JOIN present USING (kind, name)"""
REFRESH_ROWS_PROCESSED_SQL = f"""WITH {_EVENTS}
SELECT 'retail-gold' AS pipeline_name, CAST(coalesce(sum({_ROWS}), 0) AS BIGINT) AS rows_processed
FROM events WHERE origin_pipeline_name = 'retail-gold' AND event_type = 'flow_progress'"""
RUN_SUMMARY_SQL = f"""WITH {_EVENTS},
e AS (SELECT *, {_STATE} AS st FROM events WHERE origin_update_id IS NOT NULL)
SELECT origin_pipeline_name AS pipeline_name, origin_update_id AS update_id,
  min("timestamp") FILTER (WHERE event_type = 'pipeline_state_change' AND st = 'INITIALIZING') AS start_time,
  arg_max("timestamp", ("timestamp", id)) FILTER (WHERE event_type = 'pipeline_state_change' AND st IN ('COMPLETED', 'FAILED', 'CANCELED')) AS end_time,
  date_diff('microsecond', start_time, end_time) / 1e6 AS duration_seconds,
  coalesce(arg_max(st, ("timestamp", id)) FILTER (WHERE event_type = 'pipeline_state_change' AND st IN ('COMPLETED', 'FAILED', 'CANCELED')), 'UNKNOWN') AS status,
  CAST(coalesce(sum({_ROWS}) FILTER (WHERE event_type = 'flow_progress'), 0) AS BIGINT) AS rows_processed
FROM e GROUP BY 1, 2"""
LATEST_STATE_EVENT_SQL = f"""WITH {_EVENTS}
SELECT origin_pipeline_name AS pipeline_name, id AS event_id, "timestamp" AS event_time, {_STATE} AS state, origin_update_id AS update_id
FROM events WHERE event_type = 'pipeline_state_change'
QUALIFY row_number() OVER (PARTITION BY origin_pipeline_name ORDER BY "timestamp" DESC, id DESC) = 1"""
EXPECTATION_RESULTS_BY_RUN_SQL = f"""WITH {_EVENTS},
x AS (SELECT origin_update_id AS update_id, unnest(CAST(json_extract(details, '$.flow_progress.data_quality.expectations')
  AS STRUCT(name VARCHAR, dataset VARCHAR, passed_records BIGINT, failed_records BIGINT)[])) AS e
  FROM events WHERE event_type = 'flow_progress')
SELECT update_id, e.dataset AS dataset, e.name AS rule_name, CAST(sum(e.passed_records) AS BIGINT) AS passed_records,
  CAST(sum(e.failed_records) AS BIGINT) AS failed_records FROM x GROUP BY 1, 2, 3"""
FLOW_DURATIONS_SQL = f"""WITH {_EVENTS},
e AS (SELECT *, json_extract_string(details, '$.flow_progress.status') AS fs FROM events
      WHERE event_type = 'flow_progress' AND origin_flow_name IS NOT NULL)
SELECT origin_update_id AS update_id, origin_flow_name AS flow_name,
  min("timestamp") FILTER (WHERE fs = 'QUEUED') AS queued_at,
  arg_max("timestamp", ("timestamp", id)) FILTER (WHERE fs IN ('COMPLETED', 'FAILED')) AS finished_at,
  arg_max(fs, ("timestamp", id)) FILTER (WHERE fs IN ('COMPLETED', 'FAILED')) AS final_status,
  date_diff('microsecond', queued_at, finished_at) / 1e6 AS seconds
FROM e GROUP BY 1, 2"""

_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "customer_address", "customer_city", "customer_state_province",
    "customer_postal_code", "customer_country", "birthdate", "marital_status", "yearly_income", "gender",
    "total_children", "member_card", "email", "phone", "loyalty", "_source_system", "_ingestion_timestamp",
    "__START_AT", "__END_AT",
]
_TEXT_COLUMNS = {
    "first_name", "last_name", "customer_address", "customer_city", "customer_state_province", "customer_postal_code",
    "customer_country", "birthdate", "marital_status", "yearly_income", "gender", "member_card", "email", "phone",
    "_source_system",
}


def _in_groups(user: str, groups: tuple) -> str:
    names = ", ".join(f"'{g}'" for g in groups)
    return (f"EXISTS (SELECT 1 FROM access_grants WHERE user_email = '{user}' AND grant_type = 'group' "
            f"AND grant_value IN ({names}))")


def _grant_values(user: str, kind: str) -> str:
    return (f"(SELECT grant_value FROM access_grants WHERE user_email = '{user}' AND grant_type = '{kind}' "
            "AND grant_value IS NOT NULL)")


def _tagged(table: str, column: str | None, tag: str, value: str | None = None) -> str:
    col = "column_name IS NULL" if column is None else f"column_name = '{column}'"
    val = "" if value is None else f" AND tag_value = '{value}'"
    return (f"EXISTS (SELECT 1 FROM eff_obj WHERE schema_name = 'gold' AND table_name = '{table}' AND {col} "
            f"AND tag_name = '{tag}'{val})")


def _country_filter(alias: str, table: str, column: str, user: str) -> str:
    exempt = _in_groups(user, ("Admin", "pipeline_service_principals"))
    return (f"(NOT {_tagged(table, None, 'data_country')} OR {exempt} OR NOT {_tagged(table, column, 'data_country')} "
            f"OR {alias}.{column} IN {_grant_values(user, 'country')})")


def _region_filter(alias: str, user: str) -> str:
    return f"({_in_groups(user, ('Admin',))} OR {alias}.sales_region IN {_grant_values(user, 'region')})"


def _customer_projection(user: str, pii: bool = True, names: bool = True) -> str:
    pii_exempt = _in_groups(user, ("Admin", "Data_Compliance", "pipeline_service_principals"))
    name_exempt = _in_groups(user, ("Admin", "Data_Compliance"))
    out = []
    for c in _CUSTOMER_COLUMNS:
        expr = f"d.{c}"
        if c in _TEXT_COLUMNS:
            if pii:
                expr = (f"CASE WHEN {_tagged('dim_customers', c, 'classification', 'PII')} AND NOT {pii_exempt} "
                        f"THEN '***MASKED_PII***' ELSE {expr} END")
            if names and c in ("first_name", "last_name"):
                expr = f"CASE WHEN NOT {name_exempt} THEN '***MASKED***' ELSE {expr} END"
        out.append(f"{expr} AS {c}")
    return ", ".join(out)


ROW_FILTER_BY_COUNTRY_SQL = f"""WITH {_VOCAB}, {_STORES}
SELECT d.* FROM dim_stores d WHERE {_country_filter('d', 'dim_stores', 'store_country', 'ca@example.com')}"""
ROW_FILTER_BY_REGION_SQL = f"""WITH {_STORES}
SELECT d.* FROM dim_stores d WHERE {_region_filter('d', 'mx@example.com')}"""
MASK_PII_COLUMNS_SQL = f"""WITH {_VOCAB}, {_DIMS}
SELECT {_customer_projection('guest@example.com', names=False)} FROM dim_customers d"""
MASK_NAME_COLUMNS_SQL = f"""WITH {_VOCAB}, {_DIMS}
SELECT {_customer_projection('ca@example.com', pii=False)} FROM dim_customers d"""
GOVERNED_READ_SQL = f"""WITH {_VOCAB}, {_DIMS}
SELECT {_customer_projection('mx@example.com')} FROM dim_customers d
WHERE {_country_filter('d', 'dim_customers', 'customer_country', 'mx@example.com')}"""
GOVERNED_PREVIEW_SQL = f"""WITH {_VOCAB}, {_DIMS},
v AS (SELECT {_customer_projection('ca@example.com')} FROM dim_customers d
      WHERE {_country_filter('d', 'dim_customers', 'customer_country', 'ca@example.com')})
SELECT customer_id, first_name, customer_address, customer_country FROM v ORDER BY customer_id LIMIT 10"""
VISIBLE_ROWS_BY_COUNTRY_SQL = f"""WITH {_VOCAB}, {_DIMS}
SELECT table_name, country, visible_rows FROM (
  SELECT 'dim_stores' AS table_name, d.store_country AS country, count(*) AS visible_rows FROM dim_stores d
  WHERE {_country_filter('d', 'dim_stores', 'store_country', 'ca@example.com')} AND {_region_filter('d', 'ca@example.com')}
  GROUP BY 1, 2
  UNION ALL
  SELECT 'dim_customers', d.customer_country, count(*) FROM dim_customers d
  WHERE {_country_filter('d', 'dim_customers', 'customer_country', 'ca@example.com')} GROUP BY 1, 2)
ORDER BY table_name, country NULLS FIRST"""
_OTHERS = """countries AS (SELECT DISTINCT user_email, grant_value AS country FROM access_grants WHERE grant_type = 'country'
  AND grant_value IS NOT NULL AND user_email NOT IN (SELECT user_email FROM exempt))"""
_EXEMPT = """exempt AS (SELECT DISTINCT user_email FROM access_grants WHERE grant_type = 'group'
  AND grant_value IN ('Admin', 'pipeline_service_principals'))"""
TERRITORY_SALES_BY_USER_SQL = f"""WITH {_FACT_SALES}, {_EXEMPT}, {_OTHERS},
seen AS (SELECT user_email, f.* FROM exempt, fact_sales f
  UNION ALL SELECT user_email, f.* FROM countries c JOIN fact_sales f ON f.store_country = c.country)
SELECT user_email, store_country, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       {_dec_sum('total_revenue')} AS revenue, {_dec_sum('total_profit')} AS profit
FROM seen GROUP BY user_email, store_country"""
STORE_COUNTRY_NORMALIZATION_SQL = f"""WITH {_VOCAB}, {_STORES}, {_EXEMPT}, {_OTHERS},
listed AS (SELECT store_id, store_country, v.c AS normalized_country FROM dim_stores
  JOIN (VALUES ('USA'), ('Canada'), ('Mexico')) v(c) ON lower(trim(store_country, ' ')) = lower(v.c)
  WHERE store_country NOT IN ('USA', 'Canada', 'Mexico')),
sight AS (SELECT l.store_id, u.user_email,
    EXISTS (SELECT 1 FROM countries c WHERE c.user_email = u.user_email AND c.country = l.normalized_country) AS after,
    EXISTS (SELECT 1 FROM countries c WHERE c.user_email = u.user_email AND c.country = l.store_country) AS before
  FROM listed l, (SELECT DISTINCT user_email FROM countries) u
  WHERE {_tagged('dim_stores', None, 'data_country')} AND {_tagged('dim_stores', 'store_country', 'data_country')})
SELECT l.*, s.user_email, CASE WHEN s.after THEN 'gained' WHEN s.before THEN 'lost' END AS impact
FROM listed l LEFT JOIN sight s ON s.store_id IS NOT DISTINCT FROM l.store_id AND s.after <> s.before"""
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_FACT_SALES},
items AS (SELECT DISTINCT customer_id, store_id, CAST(transaction_date AS DATE) AS day, product_id FROM fact_sales
  WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND transaction_date IS NOT NULL),
held AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM items a JOIN items b USING (customer_id, store_id, day) WHERE a.product_id < b.product_id GROUP BY 1, 2)
SELECT p.*, baskets::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT customer_id, store_id, day FROM items)) / (a.n * b.n) AS lift
FROM pairs p JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b"""
LIVE_STOCK_LEVELS_SQL = f"""WITH {_STAGED}, {_SILVER_INVENTORY},
latest AS (SELECT * FROM silver_inventory WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND inventory_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY inventory_date DESC) = 1),
live AS (SELECT l.store_id, l.product_id, inventory_date AS counted_at, stock_on_hand AS counted_stock,
    CAST(coalesce((SELECT sum(quantity) FROM silver_transactions t WHERE source_type = 'KAFKA_STREAM' AND t.store_id = l.store_id
      AND t.product_id = l.product_id AND CAST(t.transaction_date AS DATE) > CAST(l.inventory_date AS DATE)), 0) AS BIGINT) AS sold_since
  FROM latest l)
SELECT *, counted_stock - sold_since AS estimated_stock, counted_stock - sold_since <= 0 AS sold_out FROM live"""

QUERIES = {
    "staged_transactions": STAGED_TRANSACTIONS_SQL,
    "silver_transactions": SILVER_TRANSACTIONS_SQL,
    "silver_stores": SILVER_STORES_SQL,
    "silver_returns": SILVER_RETURNS_SQL,
    "silver_inventory": SILVER_INVENTORY_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "store_history": STORE_HISTORY_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_stores": DIM_STORES_SQL,
    "dim_calendar": DIM_CALENDAR_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_returns": FACT_RETURNS_SQL,
    "fact_inventory_snapshot": FACT_INVENTORY_SNAPSHOT_SQL,
    "sales_as_sold": SALES_AS_SOLD_SQL,
    "territory_sales_by_user": TERRITORY_SALES_BY_USER_SQL,
    "store_country_normalization": STORE_COUNTRY_NORMALIZATION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "live_stock_levels": LIVE_STOCK_LEVELS_SQL,
    "stock_cover": STOCK_COVER_SQL,
    "sales_load_reconciliation": SALES_LOAD_RECONCILIATION_SQL,
    "revenue_by_region": REVENUE_BY_REGION_SQL,
    "sales_by_store_month": SALES_BY_STORE_MONTH_SQL,
    "top_products_by_region": TOP_PRODUCTS_BY_REGION_SQL,
    "return_rate_by_product": RETURN_RATE_BY_PRODUCT_SQL,
    "reorder_alerts": REORDER_ALERTS_SQL,
    "customer_sales_summary": CUSTOMER_SALES_SUMMARY_SQL,
    "sales_by_day_of_week": SALES_BY_DAY_OF_WEEK_SQL,
    "orphan_transactions_report": ORPHAN_TRANSACTIONS_REPORT_SQL,
    "unmatched_country_stores": UNMATCHED_COUNTRY_STORES_SQL,
    "bronze_row_counts": BRONZE_ROW_COUNTS_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "late_message_report": LATE_MESSAGE_REPORT_SQL,
    "date_format_profile": DATE_FORMAT_PROFILE_SQL,
    "expectation_metrics": EXPECTATION_METRICS_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "customers_as_of": CUSTOMERS_AS_OF_SQL,
    "product_price_summary": PRODUCT_PRICE_SUMMARY_SQL,
    "history_load_activity": HISTORY_LOAD_ACTIVITY_SQL,
    "tag_assignment": TAG_ASSIGNMENT_SQL,
    "tag_compliance_audit": TAG_COMPLIANCE_AUDIT_SQL,
    "pii_tag_coverage": PII_TAG_COVERAGE_SQL,
    "required_objects_check": REQUIRED_OBJECTS_CHECK_SQL,
    "refresh_rows_processed": REFRESH_ROWS_PROCESSED_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "latest_state_event": LATEST_STATE_EVENT_SQL,
    "expectation_results_by_run": EXPECTATION_RESULTS_BY_RUN_SQL,
    "flow_durations": FLOW_DURATIONS_SQL,
    "row_filter_by_country": ROW_FILTER_BY_COUNTRY_SQL,
    "row_filter_by_region": ROW_FILTER_BY_REGION_SQL,
    "mask_pii_columns": MASK_PII_COLUMNS_SQL,
    "mask_name_columns": MASK_NAME_COLUMNS_SQL,
    "governed_read": GOVERNED_READ_SQL,
    "governed_preview": GOVERNED_PREVIEW_SQL,
    "visible_rows_by_country": VISIBLE_ROWS_BY_COUNTRY_SQL,
}
