"""Run queries with cluster-style plans in a dedicated Spark session with event logging enabled.

Usage: ``python -m tests.logged_runs DATA_DIR FOLDER QUERY...``
"""

import sys
from concurrent.futures import ThreadPoolExecutor

from cuadra import build_session
from cuadra.discovery import discover_queries


def main(data_dir: str, log_dir: str, *query_names: str) -> None:
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.warehouse.dir": f"{log_dir}/warehouse",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("local[*]", spark_conf)
    queries = discover_queries()

    def run_query(name: str) -> None:
        spark.sparkContext.setJobDescription(name)
        queries[name](spark, data_dir).write.format("noop").mode("overwrite").save()

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_query, query_names))
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
