"""Derived tables written once per input and reused by later jobs.

The typed listings table is the input of most analyses. Parsing every stored JSON body again
for each analysis would repeat the costliest step of the whole system, so the table is written
once, as run-partitioned Parquet under the shared checkpoint folder, and read back with column
pruning and filter pushdown. It is keyed by a fingerprint of the source files (path, size and
modification time), so a changed input gets a new table. Writers use a unique folder and
add a `_COMMITTED` marker once the write has returned; only marked folders are used.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from casaflux.storage import checkpoint_root


def files_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Digest of the (path, size, modification time) of every file under `path`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    entries = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:32]


MARKER = "_COMMITTED"


def _mark(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path, MARKER)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def _committed(spark: SparkSession, root: str, prefix: str) -> str | None:
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return None
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            return status.getPath().toString()
    return None


def derived_table(spark: SparkSession, name: str, source: str, build, write, read, version: int) -> DataFrame:
    """Read the derived table `name` of `source`, building and writing it first if needed.

    `build()` returns the DataFrame to store, `write(df, path)` stores it and `read(spark,
    path)` reads it back. `version` is raised whenever the logic that builds the
    table changes, so changed code never reuses a table built by older code.
    """
    digest = files_fingerprint(spark, source)
    if digest is None:
        return build()
    digest = hashlib.sha256(f"{digest}|{version}".encode("utf-8")).hexdigest()[:32]
    root = checkpoint_root(spark) + "/casaflux/derived"
    prefix = f"{name}-{digest}-"
    path = _committed(spark, root, prefix)
    if path is None:
        path = f"{root}/{prefix}{uuid.uuid4().hex}"
        write(build(), path)
        _mark(spark, path)
    return read(spark, path)
