"""Experiment reports: per-arm metrics written as nested JSON documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageprofile.operators import fetch_log
from pageprofile.sources.exports import write_json_documents


@dataclass
class ExperimentReport:
    rows: DataFrame
    documents_path: str
    summary_path: str


def experiment_report(attempts: DataFrame, runs: DataFrame, out_dir: str) -> ExperimentReport:
    """Per-arm counters, rates, timing and baseline comparison, with nested JSON documents.

    Writes one JSON document per experiment (``{experiment, arms: [...]}``)
    and one summary document keyed by experiment.
    """
    # one row per crawl run: checkpointed so the three outputs below read the
    # fetch log (and remove its copies) once
    full = fetch_log.experiment_report(attempts, runs).checkpoint()
    docs = full.groupBy("experiment").agg(
        F.array_sort(F.collect_list(F.struct("run_id", "report"))).alias("arms")
    )
    doc_text = F.to_json(
        F.struct("experiment", F.transform("arms", lambda a: a["report"]).alias("arms")),
        {"ignoreNullFields": "false"},
    )
    docs_path = write_json_documents(
        docs.select("experiment", doc_text.alias("doc")), f"{out_dir}/experiments", ["experiment"], "doc"
    )
    summary = docs.agg(
        F.to_json(
            F.map_from_entries(F.collect_list(F.struct("experiment", F.transform("arms", lambda a: a["report"])))),
            {"ignoreNullFields": "false"},
        ).alias("summary")
    )
    summary.coalesce(1).write.mode("errorifexists").text(f"{out_dir}/summary")
    return ExperimentReport(full.drop("report"), docs_path, f"{out_dir}/summary")


def write_metrics_report(attempts: DataFrame, runs: DataFrame, out_dir: str) -> DataFrame:
    """Per experiment, a JSON object keyed by arm with counters, rates and timing.

    Writes one JSON file per experiment and a summary JSON keyed by experiment;
    returns the per-experiment rows (experiment, n_arms, report_json).
    """
    reports = fetch_log.arm_reports(fetch_log.run_metrics(attempts, runs)).checkpoint()
    write_json_documents(reports, f"{out_dir}/experiments", ["experiment"], "report_json")
    key = F.regexp_extract(F.to_json(F.array("experiment")), r"^\[(.*)\]$", 1)
    summary = reports.agg(
        F.concat(
            F.lit("{"),
            F.concat_ws(",", F.array_sort(F.collect_list(F.concat(key, F.lit(":"), F.col("report_json"))))),
            F.lit("}"),
        ).alias("summary")
    )
    summary.coalesce(1).write.mode("errorifexists").text(f"{out_dir}/summary")
    return reports
