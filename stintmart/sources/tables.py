"""Reading input tables, declared schemas, sinks and run folders.

Inputs are Parquet tables named after the dataset (``<dir>/<name>.parquet``).
Outputs go to a fresh folder per run under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so a rebuild never overwrites the tables a
previous run produced and lineage is cut at every written table.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STINT_SCHEMA = T.StructType(
    [
        T.StructField("stint_id", T.StringType()),
        T.StructField("stay_ID", T.StringType()),
        T.StructField("unique_identifier", T.StringType()),
        T.StructField("book_in_date_time", T.TimestampNTZType()),
        T.StructField("book_out_date_time", T.TimestampNTZType()),
        T.StructField("detention_facility_code", T.StringType()),
        T.StructField("detention_facility", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("bond_posted_date", T.DateType()),
        T.StructField("bond_posted_amount", T.DoubleType()),
        T.StructField("detention_release_reason", T.StringType()),
        T.StructField("likely_duplicate", T.BooleanType()),
        T.StructField("book_in_criminality", T.StringType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("final_order_yes_no", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("citizenship_country", T.StringType()),
    ]
)
STINT_COLUMNS = [f.name for f in STINT_SCHEMA.fields]

POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("detention_facility_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("n_detained", T.LongType()),
    ]
)

ARREST_SCHEMA = T.StructType(
    [
        T.StructField("apprehension_date", T.TimestampNTZType()),
        T.StructField("apprehension_state", T.StringType()),
        T.StructField("apprehension_aor", T.StringType()),
        T.StructField("apprehension_method", T.StringType()),
        T.StructField("apprehension_criminality", T.StringType()),
        T.StructField("unique_identifier", T.StringType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("citizenship_country", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("change_type", T.StringType()),
    ]
    + STINT_SCHEMA.fields
)

DETAINER_SCHEMA = T.StructType(
    [
        T.StructField("detainer_prepare_date", T.TimestampNTZType()),
        T.StructField("detainer_type", T.StringType()),
        T.StructField("detainer_facility", T.StringType()),
        T.StructField("facility_state", T.StringType()),
        T.StructField("detainer_lifted_date", T.DateType()),
        T.StructField("detainer_lift_reason", T.StringType()),
        T.StructField("charge_code", T.StringType()),
        T.StructField("unique_identifier", T.StringType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("citizenship_country", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "detention_stints": STINT_SCHEMA,
    "facility_population": POPULATION_SCHEMA,
    "arrests": ARREST_SCHEMA,
    "detainers": DETAINER_SCHEMA,
    "stint_changes": CHANGE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset; declared columns are cast to their declared type, extra columns pass through."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = DECLARED_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns (matched ignoring case) and keep any others as they are.

    A declared column that is absent is an error naming the column. Casts use
    ``try_cast`` so a dirty value becomes NULL instead of failing the job.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing declared columns: {', '.join(missing)}")
    declared = {f.name.lower(): f for f in schema.fields}
    cols = []
    for c in df.columns:
        field = declared.get(c.lower())
        if field is None:
            cols.append(F.col(f"`{c}`"))
        elif df.schema[c].dataType == field.dataType:
            cols.append(F.col(f"`{c}`").alias(field.name))
        else:
            cols.append(F.col(f"`{c}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_values: Iterable[str] = ("NA",)) -> DataFrame:
    """Header CSV whose quoted fields may hold commas and line breaks; spaces are kept.

    Without a schema every column is a string, which keeps postal codes such as
    ``00979`` intact. ``null_values`` lists the tokens read as NULL.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    tokens = list(null_values)
    if tokens:
        reader = reader.option("nullValue", tokens[0])
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    for token in tokens[1:]:
        df = df.select(*[F.when(F.col(f"`{c}`") == token, None).otherwise(F.col(f"`{c}`")).alias(c)
                         for c in df.columns])
    return df


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` as the cluster sets it.

    Only when a local session names none (a laptop run, a test) is a scratch
    folder created and registered as the checkpoint folder; on a cluster a
    machine-local folder would be invisible to the executors, so the setting
    is required there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        root = tempfile.mkdtemp(prefix="stintmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """A fresh, not yet existing folder for one run's outputs."""
    base = parent.rstrip("/") if parent else work_root(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def sink_overwrite(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so it works for cluster file systems too."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``, sorted; none if there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def state_of(spark: SparkSession, paths: Iterable[str]) -> str:
    """A short name that stays the same as long as the files and folders at ``paths`` do: their names, sizes and times."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        files = fs.listStatus(hpath) if fs.exists(hpath) else []
        found += [f"{path} {f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files]
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def finished_attempt(spark: SparkSession, folder: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> str:
    """Where an earlier attempt finished writing its table in ``folder``; if none did, where a new one now has.

    Unfinished attempts are passed over and left as they are.
    """
    for name in children(spark, folder):
        if is_complete(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    path = new_run_dir(spark, "attempt", folder)
    build().write.parquet(path, partitionBy=list(partition_by) or None)
    return path


def resumed(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table of ``folder``, built only if no earlier attempt finished it."""
    return spark.read.parquet(finished_attempt(spark, folder, build))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a written table at ``path`` finished (Spark's ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")

