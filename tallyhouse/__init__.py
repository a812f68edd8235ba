"""A change data capture (CDC) warehouse for retail banking tables on Apache Spark.

Change events flow from broker messages to landed files, append-only raw logs, latest-state staging,
SCD Type 2 snapshots and a validated star schema. These feed reports, the ledger, fraud monitoring and models.
"""

__version__ = "0.2.0"
