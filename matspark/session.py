"""Session helpers: building a local session and locating shared storage.

Jobs write side outputs (quarantines, written tables, model bundles) below
the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a written table survives the loss of any
executor and cuts long lineages.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "matspark", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only for local sessions.

    On a cluster the folder must be configured, because a machine-local
    folder is not visible to other executors.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="matspark-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint folder for written tables."""
    root = ensure_checkpoint_dir(spark)
    base = root.rstrip("/") + "/matspark"
    path = "/".join([base, *[p.strip("/") for p in parts if p]])
    local = _strip_scheme(path)
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path


_CODE_TAG: list[str] = []


def code_tag() -> str:
    """A short hash of this package's source, so that tables written by one
    version of the code are never read back by another."""
    if not _CODE_TAG:
        h = hashlib.sha1()
        pkg = os.path.dirname(os.path.abspath(__file__))
        for dirpath, dirs, files in sorted(os.walk(pkg)):
            dirs.sort()
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    with open(os.path.join(dirpath, f), "rb") as fh:
                        h.update(f.encode() + b"\0" + fh.read())
        _CODE_TAG.append(h.hexdigest()[:8])
    return _CODE_TAG[0]


def location_tag(spark: SparkSession, path: str) -> str:
    """A short stable tag of a folder's full address, whatever file system it is on."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return hashlib.sha1(full.encode()).hexdigest()[:12]


def input_tag(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ()) -> str:
    """A short stable tag of an input folder and the data files read from it.

    Written tables are stored under this tag. It covers the name, length and
    modification time of every file of every table, on any file system, so
    outputs built from older files are never taken for those of newer ones.
    """
    h = hashlib.sha1(location_tag(spark, data_dir).encode())
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for name in sorted(names):
        table = f"{data_dir.rstrip('/')}/{name}.parquet"
        path = jvm.org.apache.hadoop.fs.Path(table)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            h.update(f"{name}:absent".encode())
            continue
        status = fs.getFileStatus(path)
        if status.isDirectory():
            # many part files are listed by Spark; their content isn't read
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table)
            found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
            h.update(f"{name}:{found[0]}:{found[1]}".encode())
        else:
            h.update(f"{name}:{status.getLen()}:{status.getModificationTime()}".encode())
    return h.hexdigest()[:12]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per context.

    Zips the package and adds it with ``addPyFile``, as ``--py-files`` would;
    Spark then sends the file to every executor. Harmless where the package is
    installed there already.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    zpath = os.path.join(tempfile.mkdtemp(prefix="matspark-code-"), "matspark.zip")
    with zipfile.ZipFile(zpath, "w") as zf:
        for dirpath, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zpath)
