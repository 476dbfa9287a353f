"""Jobs that list, scan and load staged files."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    size,
    split,
    substring_index,
    when,
)

from quayside.concurrency import parallel_map
from quayside.database import Database
from quayside.functions.documents import to_json_text, json_type
from quayside.functions.text import is_full_match
from quayside.functions.times import timestamp_lit, start_of_second
from quayside.ingest import contacts
from quayside.ingest.contacts import (
    CONTACT_FILES,
    EXTERNAL_CONTACT_FILES,
    JSON_CONTACT_PATTERN,
)
from quayside.locations import Folder
from quayside.operators.frames import union_by_name
from quayside.operators.loading import (
    FileFeed,
    LoadResult,
    OnError,
    get_load_errors,
    load_files,
    load_json_files,
    get_load_report,
)
from quayside.operators.validation import STATUS
from quayside.plans.inputs import EXTERNAL_STORES, read_archived_files, restore_stage
from quayside.reports.contacts import find_identity_clusters, reconcile
from quayside.schemas import CONTACTS, STAGED_FILES, VALIDATION_RULES
from quayside.sources.delimited import COMMA_FORMAT, LandedFiles
from quayside.sources.json_text import one_row_per_document, with_documents
from quayside.sources.stage import ScratchStage, Stage
from quayside.sources.tables import read_table
from quayside.workspace import get_shared_folder

# Matches paths whose file name doesn't start with an underscore or a dot.
_DATA_FILE_PATTERN = r"(?s).*/[^/_.][^/]*"


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in all stages without opening them.

    Returns one row per file with its modification time truncated to seconds and, if uncompressed, its size. Empty
    files and names starting with ``_`` or ``.`` are excluded as marker files. The result is the same on stores
    that overwrite modification times.
    """
    prefixed_path = concat_ws("/", "stage_name", "file_path")
    archive = read_table(spark, data_dir, STAGED_FILES).withColumn(
        "file_path", prefixed_path
    )
    preserves_mtime = Folder(spark, get_shared_folder(spark)).url.startswith("file:")
    all_stages = ScratchStage(
        spark, upload_times=None if preserves_mtime else archive
    ).put(archive)
    stage_and_path = split("file_path", "/", 2)
    is_compressed = col("file_path").endswith(".gz")
    return all_stages.files(_DATA_FILE_PATTERN).select(
        stage_and_path[1].alias("file_path"),
        stage_and_path[0].alias("stage_name"),
        substring_index("file_path", "/", -1).alias("file_name"),
        is_compressed.alias("is_compressed"),
        when(~is_compressed, col("size")).alias("plain_bytes"),
        start_of_second(col("modified_at")).alias("modified_at"),
    )


def csv_null_tokens_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the new-customer CSV files without casting any fields.

    Returns one row per record with its field count and first four fields as strings. Only empty fields, ``NULL``
    and ``null`` are parsed as null. Useful for diagnosing why a load rejects a sender's records.
    """
    records = LandedFiles(
        restore_stage(spark, data_dir, "new_customers").line_batches(), COMMA_FORMAT
    ).records()
    column_names = ("first_name", "last_name", "email", "signup_text")
    return records.select(
        "file_path",
        size("fields").alias("field_count"),
        *[
            COMMA_FORMAT.field(index).alias(name)
            for index, name in enumerate(column_names)
        ],
    )


def _load_in_transaction(
    db: Database, stage: Stage, feed: FileFeed = CONTACT_FILES, sub_path: str = ""
) -> LoadResult:
    with db.transaction() as tx:
        return load_files(tx, stage, feed, sub_path)


def contacts_csv_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load new contact files and return the contacts table.

    A file is skipped if any record has an invalid id or doesn't have exactly ten fields, since a stray delimiter
    may indicate wider corruption. Each row includes its source file. Duplicate records are retained, but no file
    is loaded twice.
    """
    db = Database(spark, database)
    _load_in_transaction(db, restore_stage(spark, data_dir, "contacts_csv"))
    return db.read(CONTACTS.name)


def contacts_load_errors(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load new contact files and save that load's rejected records for the sender to fix.

    Returns one row per invalid record with its file, raw text and first error. Valid records in skipped files
    aren't included.
    """
    db = Database(spark, database)
    load_result = _load_in_transaction(
        db, restore_stage(spark, data_dir, "contacts_csv")
    )
    with db.transaction() as tx:
        tx.replace(
            "saved_load_errors",
            get_load_errors(tx, CONTACTS.name, load_result.load_id).drop("line_no"),
        )
    return db.read("saved_load_errors")


def contacts_load_report(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load new contact files and return a per-file load report.

    Each attempted file is reported as LOADED or SKIPPED, with counts of parsed records, loaded rows and errors.
    Header-only files count as loaded.
    """
    db = Database(spark, database)
    load_result = _load_in_transaction(
        db, restore_stage(spark, data_dir, "contacts_csv")
    )
    return get_load_report(db.snapshot(), CONTACTS.name, load_result.load_id).drop(
        "load_id"
    )


def contacts_salvage_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load new contact files, then append and return the valid records from skipped files.

    Use this for files that the sender won't fix. Later loads don't reprocess these files.
    """
    db = Database(spark, database)
    stage = restore_stage(spark, data_dir, "contacts_csv")
    _load_in_transaction(db, stage)
    return _load_in_transaction(
        db, stage, replace(CONTACT_FILES, on_error=OnError.SKIP_RECORD)
    ).rows


def contacts_incremental_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    run_times: tuple[datetime, ...] = (
        datetime(2025, 2, 1),
        datetime(2025, 3, 1),
        datetime.max,
        datetime.max,
    ),
) -> DataFrame:
    """Replay a schedule of incremental contact loads, with new files staged between runs.

    Each run loads the unprocessed files uploaded before its run time, and retries skipped files in case they were
    fixed. Returns one row per run with file counts, rows loaded and the table's resulting row count. Files
    without records aren't counted.
    """
    files = read_archived_files(spark, data_dir, "contacts_csv")
    uploaded_at = col("modified_at")
    db = Database(spark, database)
    stage = ScratchStage(spark)
    run_summaries = []
    for run_no, (since, until) in enumerate(
        zip((datetime.min, *run_times), run_times), start=1
    ):
        if since < until:
            stage.put(
                files.where(
                    (uploaded_at >= timestamp_lit(since))
                    & (uploaded_at < timestamp_lit(until))
                )
            )
        load_result = _load_in_transaction(db, stage)
        snapshot = db.snapshot()
        totals = get_load_report(
            snapshot, CONTACTS.name, load_result.load_id
        ).selectExpr(
            f"{run_no} AS run_no",
            "count_if(load_status = 'LOADED' AND rows_parsed > 0) AS files_loaded",
            "count_if(load_status = 'SKIPPED') AS files_skipped",
            "coalesce(sum(rows_loaded), 0) AS rows_loaded",
        )
        run_summaries.append(
            totals.withColumn(
                "table_rows", snapshot.read(CONTACTS.name).agg(count("*")).scalar()
            )
        )
    return union_by_name(run_summaries)


def contacts_subpath_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    sub_path: str = "contacts_csv/2025-03",
) -> DataFrame:
    """Load contact files in priority order: the last file by path, then ``sub_path``, then the rest.

    A fourth load repeats ``sub_path`` and adds no rows, since each file is loaded once regardless of which prefix
    selects it. The stage is read through a ``viewfs`` mount, and each load lists only the directories it targets.
    Returns one row per loaded record with its ``load_no``.
    """
    db = Database(spark, database)
    stage = restore_stage(spark, data_dir, "contacts_csv").mounted()
    path = col("file_path")
    candidates = read_archived_files(spark, data_dir, "contacts_csv").where(
        is_full_match(path, CONTACT_FILES.pattern)
    )
    last_file = candidates.agg(F.max(path)).first()[0]
    return union_by_name(
        _load_in_transaction(db, stage, sub_path=prefix).rows.select(
            lit(load_no).alias("load_no"), "*"
        )
        for load_no, prefix in enumerate((last_file, sub_path, "", sub_path), start=1)
        if prefix is not None
    )


def contacts_load_validate(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load new contact files and split them into valid and rejected records using the stored validation rules.

    The load, both tables and the audit row are committed atomically, so unvalidated contacts are never visible.
    Returns this run's records with their ``validation_status``.
    """
    stage = restore_stage(spark, data_dir, "contacts_csv")
    rules = read_table(spark, data_dir, VALIDATION_RULES)
    with Database(spark, database).transaction() as tx:
        validated = contacts.load_and_validate(tx, stage, rules)
    return validated.rows.select("file_path", "id", "email", "postalcode", STATUS)


def contacts_latest_upsert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert the latest record for each contact id.

    Records are ordered by upload time, file path and line number, so merge order doesn't matter. The latest record
    overwrites all values, even with nulls. ``times_seen`` is the record count per id. Records without an id are
    excluded.
    """
    db = Database(spark, database)
    with db.transaction() as tx:
        contacts.merge_contacts(
            tx, restore_stage(spark, data_dir, "contacts_csv", exact_times=True)
        )
    return contacts.CURRENT_CONTACTS.read(db.snapshot()).select(
        *CONTACTS.columns, "file_path", "times_seen"
    )


def contact_identity_clusters(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Cluster contact ids that likely belong to the same person.

    Ids are linked transitively by a shared cellphone or email. Emails are trimmed, compared case-insensitively and
    must contain an ``@``. Returns one row per id with its cluster's lowest id and size.
    """
    return find_identity_clusters(contacts_csv_load(spark, data_dir, database))


def contacts_json_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load new JSON contact files as documents without enforcing a schema.

    A top-level array is exploded into one row per element, and any other value produces one row. Files that aren't
    a single valid JSON value produce no rows. Returns each document as text with its file, position and JSON type.
    """
    db = Database(spark, database)
    stage = restore_stage(spark, data_dir, "contacts_json")
    with db.transaction() as tx:
        load_json_files(tx, stage, contacts.CONTACT_DOCUMENTS, JSON_CONTACT_PATTERN)
    serialized = db.read(contacts.CONTACT_DOCUMENTS).withColumn(
        "json_data", to_json_text(col("json_data"))
    )
    return serialized.select(
        "file_path",
        "element_no",
        json_type(col("json_data")).alias("json_type"),
        "json_data",
    )


def contacts_json_flatten(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Flatten the JSON contact files into a table of phone entries, for tools that can't read nested data.

    A contact without phones still produces one row. Values of the wrong JSON type become null rather than being
    cast, and non-object documents are excluded.
    """
    db = Database(spark, database)
    files = restore_stage(spark, data_dir, "contacts_json").texts(JSON_CONTACT_PATTERN)
    documents = one_row_per_document(with_documents(files, "text", origin="file_path"))
    with db.transaction() as tx:
        tx.replace("contact_phones", contacts.phone_entries(documents))
    return db.read("contact_phones")


def external_contacts_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load each partner's object store into a separate table and return their union.

    All fields remain strings to preserve letters and leading zeros in ids. Any record without exactly ten fields
    aborts that store's load, which is logged and writes no rows. The other stores still load.
    """
    db = Database(spark, database)

    def load_store(store: str) -> DataFrame:
        with db.transaction() as tx:
            contacts.load_external_store(
                tx, store, restore_stage(spark, data_dir, store)
            )
        loaded = db.read(contacts.external_table(store))
        return loaded.select(
            lit(store).alias("stage_name"), *EXTERNAL_CONTACT_FILES.table.columns
        )

    return union_by_name(parallel_map(spark, load_store, EXTERNAL_STORES))


def external_stage_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two object stores that should mirror each other.

    Returns one row per contact id with its record count in each store and a verdict: SAME, DIFFERENT, ONLY_BLOB or
    ONLY_BUCKET. Duplicates and file names don't affect the verdict. Malformed records and records without an id
    are excluded.
    """

    def read_valid_records(store: str) -> DataFrame:
        records = EXTERNAL_CONTACT_FILES.land(
            restore_stage(spark, data_dir, store)
        ).good_records()
        return contacts.identified(records).select(
            *EXTERNAL_CONTACT_FILES.table.columns
        )

    blob, bucket = parallel_map(spark, read_valid_records, ["ext_blob", "ext_bucket"])
    return reconcile("id", blob=blob, bucket=bucket)
