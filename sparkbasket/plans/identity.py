"""Identity-check service jobs: accounts migration, transaction and session-environment reports,
transaction images, and client configuration maps.

Keyed writes go to versioned ``KeyedTable`` folders under the shared checkpoint folder: a new
version becomes visible only after it is completely written, and the previous one stays readable
until then.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.maps import flag_with_default, map_to_json, put_map_entry
from ..operators.ranking import top_k
from ..operators.relational import backfill_columns, join_by_key, project_columns
from ..sources.tables import KeyedTable, read_table, scan_table
from ..sources.workspace import fresh_folder, materialize

log = logging.getLogger(__name__)

# The cut-over instant of the accounts migration: one timestamp for the whole run, so a re-run
# writes the same table.
MIGRATION_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)

# The instant at which kept images are held against their clients' purge periods.
PURGE_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)

# The settings of a client configuration, in their natural order, with how each value is read:
# text as stored, a JSON array of strings, an integer, or a flag that defaults to true.
CONFIG_SETTINGS = [
    ("doc_check", "text"), ("checks_detail", "text"), ("extra_checks_detail", "text"), ("device_check", "text"),
    ("device", "text"), ("dictionary_updated", "text list"), ("callback", "text"), ("callback_url", "text"),
    ("appointments", "text"), ("pii_purge_days", "integer"), ("log_images", "flag"),
]


# -- accounts -----------------------------------------------------------------------------------

def backfill_accounts(table: KeyedTable, as_of: datetime) -> tuple[int, int]:
    """Set every account's email-confirmation time to ``as_of`` and clear its password-change flag,
    writing the table back as a new version.  Returns (version, accounts migrated).

    Every row of the table changes and no key is added, so the write by key is a map-only rewrite
    of the current version (no join).  The count reads the written version, which needs no column
    data.
    """
    migrated = backfill_columns(table.read(), {
        "date_email_confirm": F.lit(as_of).cast("timestamp"),
        "is_pass_change_required": F.lit(False),
    })
    version = table.publish(migrated)
    return version, table.read(version).count()


def account_backfill(spark: SparkSession, data_dir: str, as_of: datetime = MIGRATION_AS_OF) -> DataFrame:
    """Migrate the accounts table in place and return it after the run.

    The given accounts table is the base of a keyed table in a fresh folder (read, never copied);
    the migration writes the first version.
    """
    table = KeyedTable(spark, fresh_folder(spark, "accounts"), ["user_id"],
                       base=f"{data_dir.rstrip('/')}/accounts.parquet")
    version, migrated = backfill_accounts(table, as_of)
    log.info("migrated %d accounts to version %d", migrated, version)
    return table.read()


def account_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per (client, role), with how many are confirmed and how many are flagged."""
    return read_table(spark, data_dir, "accounts").groupBy("client_id", "role").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count("date_email_confirm").alias("n_confirmed"),
        F.count_if(F.col("is_pass_change_required")).alias("n_flagged"))


def terms_acceptance_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and terms, blanks around their name aside, the accounts that accepted them (null: a date without a name)."""
    accepted = read_table(spark, data_dir, "accounts").where("tc_name IS NOT NULL OR tc_date IS NOT NULL")
    return accepted.groupBy("client_id", F.trim("tc_name").alias("terms")).agg(F.count(F.lit(1)).alias("n_accounts"))


# -- transactions -------------------------------------------------------------------------------

def project_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions as (id, state, client_id)."""
    return project_columns(read_table(spark, data_dir, "transactions"),
                           {"id": "transaction_id", "state": "current_fsm_state", "client_id": "client_id"})


def first_rows_by_key(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` transactions by (created_at, transaction_id) with their position."""
    order = [F.col("created_at").asc(), F.col("transaction_id").asc()]
    first = top_k(read_table(spark, data_dir, "transactions"), order, n)
    # At most n rows remain, so numbering them in one window is cheap.
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                        "transaction_id", "client_id", "current_fsm_state", "created_at")


def transaction_state_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session environment row with its transaction's current state (inner join on the id)."""
    env = project_columns(read_table(spark, data_dir, "transaction_env"),
                          {"id": "transaction_id", "session_token": "session_token"})
    states = project_columns(read_table(spark, data_dir, "transactions"),
                             {"id": "transaction_id", "current_fsm_state": "current_fsm_state"})
    return join_by_key(env, states, "id", ["current_fsm_state"]).select("id", "session_token", "current_fsm_state")


def fsm_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction state: transactions, those with a session environment, and their sessions.

    Environment rows are counted per transaction before the join, so the join sees one row per
    transaction on each side.
    """
    env = read_table(spark, data_dir, "transaction_env").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_sessions"))
    tx = read_table(spark, data_dir, "transactions").select("transaction_id", "current_fsm_state")
    joined = tx.join(env, "transaction_id", "left")
    return joined.groupBy(F.col("current_fsm_state").alias("state")).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count("_sessions").alias("n_with_env"),
        F.coalesce(F.sum("_sessions"), F.lit(0)).cast("long").alias("n_sessions"))


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session environment rows whose transaction id matches no transaction (an anti-join), to
    chase environments recorded for transactions that were never stored."""
    env = read_table(spark, data_dir, "transaction_env")
    tx = read_table(spark, data_dir, "transactions").select("transaction_id")
    return env.join(tx, "transaction_id", "left_anti").select(
        "transaction_id", "session_token", "device", "client_ip", "recorded_at")


# -- images -------------------------------------------------------------------------------------

def conflicting_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image keys (transaction_id, step_no) stored more than once with different payloads or
    types: the rows a keyed copy has to choose between."""
    images = read_table(spark, data_dir, "transaction_images")
    per_key = images.groupBy("transaction_id", "step_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.coalesce(F.sha2(F.col("image"), 256), F.lit("null"))).alias("payloads"),
        F.count_distinct(F.coalesce(F.col("image_type"), F.lit("\u0000null"))).alias("types"))
    return per_key.where((F.col("payloads") > 1) | (F.col("types") > 1))


def image_scan_by_step(spark: SparkSession, data_dir: str, step_no: int = 1) -> DataFrame:
    """Images of one step: the predicate and the three columns are pushed into the parquet scan."""
    return scan_table(spark, f"{data_dir.rstrip('/')}/transaction_images.parquet",
                      columns=["transaction_id", "image_type", "image"], where=F.col("step_no") == step_no)


def image_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image type (null its own group): images, missing payloads, payload bytes, transactions."""
    return read_table(spark, data_dir, "transaction_images").groupBy("image_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("image").isNull()).alias("n_missing"),
        F.coalesce(F.sum(F.length("image")), F.lit(0)).cast("long").alias("total_bytes"),
        F.count_distinct("transaction_id").alias("n_transactions"))


def copy_rows(source: DataFrame, target: KeyedTable, columns: list[str], limit: int | None = None,
              order: list | None = None) -> DataFrame:
    """Write ``columns`` of ``source`` into ``target`` by key, replacing rows with the same key;
    binary payloads are copied unchanged.  With ``limit``, only the first ``limit`` source rows in
    ``order`` (default: the key order) are copied.  Returns the target afterwards."""
    rows = source.select(*target.keys, *columns)
    if limit is not None:
        rows = top_k(rows, order or [F.col(k).asc() for k in target.keys], limit)
    target.upsert(rows, columns=columns)
    return target.read()


def transaction_image_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every transaction image into a fresh table keyed by (transaction_id, step_no)."""
    target = KeyedTable(spark, fresh_folder(spark, "image_copy"), ["transaction_id", "step_no"])
    return copy_rows(read_table(spark, data_dir, "transaction_images"), target, ["image_type", "image"])


def expired_transactions(transactions: DataFrame, configs: DataFrame, as_of: datetime) -> DataFrame:
    """``transaction_id`` of the transactions that are older than their client's purge period at ``as_of``.

    The period is ``pii_purge_days`` in the configuration of the client's highest version, in days of 24
    hours.  Clients without a configuration, or with another value than plain digits there, keep everything.
    """
    current = configs.groupBy("client_id").agg(F.max_by("config", "version").alias("config"))
    days = F.trim(F.col("config")["pii_purge_days"])
    periods = current.select("client_id", F.when(days.rlike(r"^[0-9]+$"), days).alias("days")).where("days IS NOT NULL")
    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))
    # Compared as numbers of any length: a period of twenty digits is a long one, not an error.
    old = transactions.join(periods, "client_id").where(age.cast("double") > F.col("days").cast("double") * 86_400_000_000)
    return old.select("transaction_id").distinct()


def purge_images(table: KeyedTable, transactions: DataFrame, configs: DataFrame, as_of: datetime) -> tuple[int, DataFrame]:
    """Remove the images of expired transactions and publish the rest as the table's next version.

    Returns the version and the expired transactions that had images.  These are found by joining ids
    alone; images are only checked against them, which needs no shuffle as long as Spark measures them to
    be few, as in a purge that runs regularly.
    """
    images = table.read()
    expired = expired_transactions(transactions, configs, as_of)
    expired = materialize(expired.join(images.select("transaction_id").distinct(), "transaction_id", "left_semi"), "expired-images")
    return table.publish(images.join(expired, "transaction_id", "left_anti").select(images.columns)), expired


def purge_expired_images(spark: SparkSession, data_dir: str, as_of: datetime = PURGE_AS_OF) -> DataFrame:
    """The image table after all images are removed that clients no longer want to be kept."""
    table = KeyedTable(spark, fresh_folder(spark, "images"), ["transaction_id", "step_no"], base=f"{data_dir.rstrip('/')}/transaction_images.parquet")
    purge_images(table, read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "client_configs"), as_of)
    return table.read()


# -- client configurations ----------------------------------------------------------------------

def _configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "client_configs")


def client_config_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configuration map as key-sorted JSON text."""
    return _configs(spark, data_dir).select("client_id", "version", map_to_json(F.col("config")).alias("config_json"))


def config_entry_put(spark: SparkSession, data_dir: str, key: str = "log_images", value: str = "true") -> DataFrame:
    """Every configuration map with ``key`` set to ``value``, as key-sorted JSON text."""
    return _configs(spark, data_dir).select(
        "client_id", "version", map_to_json(put_map_entry(F.col("config"), key, value)).alias("config_json"))


def apply_config_defaults(configs: DataFrame) -> DataFrame:
    """Expand configuration maps into typed settings, absent settings taking their defaults."""
    m = F.col("config")
    readers = {
        "text": lambda v: v,
        "text list": lambda v: F.from_json(v, "array<string>"),
        "integer": lambda v: F.trim(v).try_cast("int"),
        "flag": lambda v: flag_with_default(v, True),
    }
    return configs.select("client_id", "version",
                          *[readers[kind](m[key]).alias(key) for key, kind in CONFIG_SETTINGS])


def config_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client configuration as a typed settings record with defaults."""
    return apply_config_defaults(_configs(spark, data_dir))


def upsert_configs(changes: DataFrame, target: KeyedTable) -> tuple[DataFrame, DataFrame]:
    """Apply configuration versions to the current-configuration table: per client the highest
    version wins, whole row, an explicit null map included.  Returns (table, rejected changes)."""
    _, rejected = target.upsert(changes.select("client_id", "version", "config"), order_by="version")
    return target.read(), rejected


def upsert_client_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exported configuration versions into a fresh current-configuration table."""
    target = KeyedTable(spark, fresh_folder(spark, "client_configs"), ["client_id"])
    table, _ = upsert_configs(_configs(spark, data_dir), target)
    return table


# Reference SQL (DuckDB), used by the tests.
ACCOUNT_BACKFILL_SQL = """
SELECT user_id, client_id, created_at, created_by, email, role, tc_date, tc_name,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS date_email_confirm, false AS is_pass_change_required
FROM accounts
"""

ACCOUNT_ROLE_COUNTS_SQL = """
SELECT client_id, role, count(*)::BIGINT AS n_accounts, count(date_email_confirm)::BIGINT AS n_confirmed,
       count(*) FILTER (WHERE is_pass_change_required)::BIGINT AS n_flagged
FROM accounts GROUP BY client_id, role
"""

PROJECT_TRANSACTIONS_SQL = "SELECT transaction_id AS id, current_fsm_state AS state, client_id FROM transactions"

FIRST_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY created_at, transaction_id)::INTEGER AS position, transaction_id, client_id,
       current_fsm_state, created_at
FROM transactions ORDER BY created_at, transaction_id LIMIT 5
"""

STATE_JOIN_SQL = """
SELECT e.transaction_id AS id, e.session_token, t.current_fsm_state
FROM transaction_env e JOIN transactions t ON e.transaction_id = t.transaction_id
"""

FSM_STATE_COUNTS_SQL = """
WITH e AS (SELECT transaction_id, count(*) AS n FROM transaction_env GROUP BY transaction_id)
SELECT t.current_fsm_state AS state, count(*)::BIGINT AS n_transactions, count(e.n)::BIGINT AS n_with_env,
       coalesce(sum(e.n), 0)::BIGINT AS n_sessions
FROM transactions t LEFT JOIN e USING (transaction_id) GROUP BY t.current_fsm_state
"""

IMAGE_SCAN_SQL = "SELECT transaction_id, image_type, image FROM transaction_images WHERE step_no = 1"

IMAGE_TYPE_SUMMARY_SQL = """
SELECT image_type, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE image IS NULL)::BIGINT AS n_missing,
       coalesce(sum(octet_length(image)), 0)::BIGINT AS total_bytes,
       count(DISTINCT transaction_id)::BIGINT AS n_transactions
FROM transaction_images GROUP BY image_type
"""

CONFIG_JSON_SQL = """
SELECT client_id, version, to_json(map_from_entries(list_sort(map_entries(config))))::VARCHAR AS config_json
FROM client_configs
"""

CONFIG_PUT_SQL = """
SELECT client_id, version,
       to_json(map_from_entries(list_sort(list_append(
           list_filter(coalesce(map_entries(config), []), lambda e: e.key <> 'log_images'),
           {'key': 'log_images', 'value': 'true'}))))::VARCHAR AS config_json
FROM client_configs
"""

CONFIG_DEFAULTS_SQL = """
SELECT client_id, version,
       map_extract_value(config, 'doc_check') AS doc_check,
       map_extract_value(config, 'checks_detail') AS checks_detail,
       map_extract_value(config, 'extra_checks_detail') AS extra_checks_detail,
       map_extract_value(config, 'device_check') AS device_check,
       map_extract_value(config, 'device') AS device,
       CAST(json(map_extract_value(config, 'dictionary_updated')) AS VARCHAR[]) AS dictionary_updated,
       map_extract_value(config, 'callback') AS callback,
       map_extract_value(config, 'callback_url') AS callback_url,
       map_extract_value(config, 'appointments') AS appointments,
       TRY_CAST(trim(map_extract_value(config, 'pii_purge_days')) AS INTEGER) AS pii_purge_days,
       CASE WHEN map_extract_value(config, 'log_images') IS NULL THEN true
            WHEN lower(trim(map_extract_value(config, 'log_images'))) = 'true' THEN true
            WHEN lower(trim(map_extract_value(config, 'log_images'))) = 'false' THEN false END AS log_images
FROM client_configs
"""

UPSERT_CONFIGS_SQL = """
SELECT client_id, max(version) AS version, arg_max_null(config, version) AS config
FROM client_configs WHERE client_id IS NOT NULL GROUP BY client_id
"""

ORPHAN_SESSIONS_SQL = """
SELECT e.transaction_id, e.session_token, e.device, e.client_ip, e.recorded_at
FROM transaction_env e ANTI JOIN transactions t ON e.transaction_id = t.transaction_id
"""

CONFLICTING_IMAGES_SQL = """
SELECT transaction_id, step_no, count(*)::BIGINT AS copies,
       count(DISTINCT coalesce(sha256(image), 'null'))::BIGINT AS payloads,
       count(DISTINCT coalesce(image_type, chr(0) || 'null'))::BIGINT AS types
FROM transaction_images GROUP BY transaction_id, step_no
HAVING count(DISTINCT coalesce(sha256(image), 'null')) > 1 OR count(DISTINCT coalesce(image_type, chr(0) || 'null')) > 1
"""

TERMS_ACCEPTANCE_SQL = """
SELECT client_id, trim(tc_name) AS terms, count(*)::BIGINT AS n_accounts FROM accounts
WHERE tc_name IS NOT NULL OR tc_date IS NOT NULL GROUP BY ALL
"""

PURGE_SQL = r"""
WITH latest AS (SELECT client_id, trim(arg_max(struct_pack(c := config), version).c['pii_purge_days']) AS days FROM client_configs GROUP BY client_id),
expired AS (SELECT transaction_id FROM transactions t JOIN latest l USING (client_id)
            WHERE regexp_full_match(days, '[0-9]+') AND created_at < TIMESTAMP '2026-01-01' - to_days(days::INTEGER))
SELECT transaction_id, step_no, image_type, image FROM transaction_images WHERE transaction_id NOT IN (SELECT transaction_id FROM expired)
"""
