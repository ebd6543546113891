"""SQL implementations of the warehouse jobs."""

from swipewatch.plans import common_sql as sql

LOAD_TRANSACTIONS_TABLE = f"""
SELECT row_number() OVER (ORDER BY loaded.id) AS id, loaded.id AS source_id, time_seconds, {sql.HOUR} AS hour_of_day,
    {sql.DAY} AS day, amount, class, {sql.COMPONENTS}
FROM card_transactions loaded"""

LOAD_VERIFICATION = f"""
SELECT count(*) AS total_rows, {sql.FRAUD_COUNT} AS fraud, {sql.LEGIT_COUNT} AS legit,
    {sql.percent("fraud", "total_rows", 3)} AS fraud_pct, {sql.mean_amount()} AS avg_amount,
    min(amount) AS min_amount, max(amount) AS max_amount
FROM card_transactions"""

UPSERT_FEED_TRANSACTIONS = f"""
SELECT *, 'kept' AS origin FROM card_transactions ANTI JOIN {sql.VALID_MESSAGES} USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (arrival_seconds), if(id IN (SELECT id FROM card_transactions), 'updated', 'inserted') AS origin
FROM {sql.VALID_MESSAGES}"""

MERGE_LABEL_UPDATES = """
SELECT id, loaded.class AS previous_class, coalesce(verdict.class, loaded.class) AS class, reported_at,
    coalesce(verdict.class <> loaded.class, false) AS changed
FROM card_transactions loaded LEFT JOIN (
    SELECT * FROM label_updates WHERE class IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, class DESC) = 1
) verdict ON txn_id = id"""
