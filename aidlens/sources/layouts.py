"""Which columns each file of a folder holds, found out once per file.

Deliveries differ: one file stores a marker as whole numbers, another lacks an optional
column.  To read each by its own columns they must be known, but opening every file
before every query would cost more than many queries do.  So what was found is kept
in a list in the shared folder, and only files that are new or changed are opened.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.session import shared_dir

FILES_OPENED_AT_ONCE = 16

LIST_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("modified", T.LongType()),
                            T.StructField("length", T.LongType()), T.StructField("layout", T.StringType())])


def files_by_layout(spark: SparkSession, path: str, kind: str, describe: Callable[[str], str]) -> dict[str, list[str]]:
    """The files under ``path``, grouped by what ``describe`` says about each.

    ``kind`` tells apart descriptions of different sorts.  Listing reads no file.
    """
    listing = spark.read.format("binaryFile").load(path).select("path", F.unix_micros("modificationTime"), "length").collect()
    files = sorted(tuple(r) for r in listing)
    folder = f"{shared_dir(spark)}/aidlens/layouts/{hashlib.sha256(f'{kind} {path}'.encode()).hexdigest()[:32]}"
    known = {}
    try:
        known = {tuple(r)[:3]: r["layout"] for r in spark.read.schema(LIST_SCHEMA).parquet(folder).collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    new = [f for f in files if f not in known]
    if new:
        with ThreadPoolExecutor(FILES_OPENED_AT_ONCE) as pool:
            found = list(pool.map(lambda f: (*f, describe(f[0])), new))
        spark.createDataFrame(found, LIST_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        known |= {f[:3]: f[3] for f in found}
    groups: dict[str, list[str]] = {}
    for f in files:
        groups.setdefault(known[f], []).append(f[0])
    return groups
