"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``: it is reachable from every executor and survives
the loss of one. Where the session names none, a folder below the warehouse
is used. The folder may lie in any store that Spark reads, so paths are only
ever handed to Spark.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up once if it is unset."""
    sc = spark.sparkContext
    current = spark.conf.get(_CONF, None) or sc.getCheckpointDir()
    if not current:
        current = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_kilnwise"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """The name of a fresh folder for one job's outputs below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/kilnwise/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Operators that run pandas code inside tasks pickle functions by module
    reference, so executors need the package. It is zipped once per
    application on the driver, and ``addPyFile`` sends it to the executors,
    the same mechanism as ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="kilnwise-py-"), "kilnwise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
