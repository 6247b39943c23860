"""stagehand: file-driven HR ingestion and hiring reports on Apache Spark.

Landing files are routed to stage tables by filename pattern, archived,
parsed and typed, stamped with lineage, and published as replacement
snapshots.  Reports and data-quality checks read the stage tables.

Every public function takes and returns DataFrames (or paths for I/O at the
edges); nothing is collected to the driver except file-level control data.
"""

from stagehand.session import configure_session, work_root

__all__ = ["configure_session", "work_root"]
