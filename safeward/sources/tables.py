"""Reading raw tables under their declared schemas, and replacing stored tables
as a whole.

Stored tables use a small commit protocol on any Hadoop-compatible file system:
each write goes to a fresh version folder, and only after Spark has committed it
does a one-line ``_commit-<number>`` file, renamed into place, name that version.
The highest number counts. No commit file is changed or deleted, so a job stopped
at any step leaves readers with the old table or the new one, never with a partial
one or none. Old versions stay until the owner of the folder clears them.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, path: str, schema: StructType, **options: object) -> DataFrame:
    """Scan a Parquet table and check it against its declared schema.

    Column names must match in order and each type must equal the declared one;
    anything else raises :class:`SchemaMismatch` instead of being coerced.
    Nullability is not compared, since Parquet writers differ on it.
    """
    df = spark.read.parquet(path, **options)
    found = [(f.name, f.dataType) for f in df.schema.fields]
    wanted = [(f.name, f.dataType) for f in schema.fields]
    if found != wanted:
        raise SchemaMismatch(
            f"{path}: expected {[(n, t.simpleString()) for n, t in wanted]}, "
            f"found {[(n, t.simpleString()) for n, t in found]}"
        )
    return df


def load_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one of the six raw tables from folder ``root`` under its declared schema."""
    return load_table(spark, table_path(root, name), RAW_TABLES[name])


# --- stored tables ---------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _commits(spark: SparkSession, root: str, name: str) -> list[str]:
    """Paths of the table's commit files, the current one last."""
    fs, folder, _ = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(folder):
        return []
    found = [s.getPath() for s in fs.listStatus(folder)]
    return sorted(p.toString() for p in found if re.fullmatch(r"_commit-\d{12}", p.getName()))


def _pointer(spark: SparkSession, root: str, name: str) -> tuple[str, str] | None:
    commits = _commits(spark, root, name)
    if not commits:
        return None
    fs, path, jvm = _fs(spark, commits[-1])
    stream = fs.open(path)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    version, _, tag = str(line).strip().partition(" ")
    return version, tag


def commit(spark: SparkSession, root: str, name: str, text: str) -> None:
    """Make ``text``, a line with a version and a tag, the table's current state in one step."""
    commits = _commits(spark, root, name)
    number = int(commits[-1][-12:]) + 1 if commits else 1
    fs, path, jvm = _fs(spark, f"{root.rstrip('/')}/{name}/_commit-{number:012d}")
    written = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/_new-{uuid.uuid4().hex}")
    out = fs.create(written, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(path) or not fs.rename(written, path):
        raise OSError(f"another job committed {path} at the same time")


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the committed version of stored table ``name``, or None."""
    ptr = _pointer(spark, root, name)
    return None if ptr is None else f"{root.rstrip('/')}/{name}/{ptr[0]}"


def current_tag(spark: SparkSession, root: str, name: str) -> str | None:
    """The tag committed with the current version (for example a stream batch id)."""
    ptr = _pointer(spark, root, name)
    return None if ptr is None else ptr[1]


#: Written once and read a few times, so it pays to pack tables tightly.
CODEC = "zstd"


def write_table(df: DataFrame, root: str, name: str, tag: str = "", apart: str | None = None) -> str:
    """Replace stored table ``name`` under ``root`` with ``df``, as a whole.

    Returns the folder of the new version. Rerunning the same job writes an
    identical new version; readers never see a half-written one. ``tag`` is
    recorded with the version in the same atomic step. Rows that differ in the boolean
    column ``apart`` lie in separate folders, for :func:`read_apart`; the table itself
    does not have that column.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    target = f"{root.rstrip('/')}/{name}/{version}"
    df.write.mode("errorifexists").parquet(target, partitionBy=apart, compression=CODEC)
    if apart and not subfolders(spark, target, apart):  # no rows, so no file has the columns yet
        spark.createDataFrame([], df.drop(apart).schema).write.mode("append").parquet(target)
    commit(spark, root, name, f"{version} {tag}".strip())
    return target


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def subfolders(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of ``column`` that folder ``path`` has a subfolder ``column=value`` for."""
    fs, jpath, _ = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return [n.partition("=")[2] for n in names if n.startswith(f"{column}=")]


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read the committed version of stored table ``name``."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed table {name!r} under {root}")
    whole = {"recursiveFileLookup": True}  # the names of subfolders are no column
    return (load_table(spark, path, schema, **whole) if schema is not None
            else spark.read.parquet(path, **whole))


def read_apart(spark: SparkSession, root: str, name: str, apart: str) -> DataFrame:
    """The rows of stored table ``name`` for which ``apart`` was true when it was written."""
    rows = spark.read.parquet(current_version(spark, root, name))
    return rows.filter(f"cast({apart} as boolean)").drop(apart) if apart in rows.columns else rows


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure ``DataFrame.checkpoint`` can use it.

    The folder comes from the session's ``spark.checkpoint.dir`` (or one set on
    the context); on a cluster it must name storage every executor can reach.
    Only a local-mode session without one gets a fresh temporary folder, since
    there the driver's disk is the whole cluster.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="safeward-ckpt-")
        sc.setCheckpointDir(base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's checkpoint folder (see :func:`checkpoint_base`).

    Each call returns a new, empty location.
    """
    base = checkpoint_base(spark)
    return f"{base.rstrip('/')}/safeward/{purpose}/{uuid.uuid4().hex}"


def stored_rows(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder, and read back.

    Cuts the lineage like a checkpoint, but later steps read only the columns
    they need, and the planner knows the table's real size. The files stay until
    the checkpoint folder is cleaned.
    """
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)
