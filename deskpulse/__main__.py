"""Command-line runner: ``python -m deskpulse JOB EXPORT_FOLDER [--out PATH] [--show N]``.

Runs one job on a folder of help-desk exports.  With ``--out`` the result
is written there as Parquet (replacing it); otherwise the first rows are
printed.  ``python -m deskpulse --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from deskpulse.operators import reports
from deskpulse.plans import build, marts, ml, runs, versions
from deskpulse.plans.context import SupportTables

# Job name -> function of (spark, export folder).
JOBS = {
    **{name: getattr(marts, name) for name in (
        "stg_agents", "stg_agent_team_history", "stg_customers", "stg_tickets", "stg_ticket_comments",
        "sla_targets", "ticket_durations", "sla_breach_flag", "sla_flag_audit", "scd2_periods",
        "dim_agents", "fct_tickets", "fct_agent_performance", "fct_customer_health",
        "fct_customer_health_corrected", "tickets_team_as_of",
        "sla_overview", "sla_by_priority", "sla_by_team_channel", "sla_team_channel_pivot", "sla_team_average",
        "csat_histogram", "csat_by_priority_breach", "csat_ttest", "sla_monthly_trend",
        "agent_summary", "top_agents", "level_performance", "team_performance", "agent_quadrants",
        "agent_quadrants_approx", "weekly_team_trend", "weekly_team_csat_pivot", "weekly_team_breach_pivot",
        "key_findings", "level_gap", "source_checks", "staging_checks", "mart_checks", "quality_report",
        "duplicate_ticket_ids", "invalid_enum_values",
    )},
    **{name: getattr(ml, name) for name in (
        "first_customer_comment", "training_set", "category_mix", "escalation_mix", "stratified_split",
        "category_tfidf", "escalation_tfidf", "encode_labels", "assemble_features", "class_weights",
        "train_category_model", "train_escalation_model", "top_terms", "feature_importance", "score_tickets",
        "save_and_reload_models", "ticket_ml_job", "batch_score_tickets", "publish_ticket_scores",
        "evaluate_ticket_models", "backtest_escalation_model",
    )},
    **{name: getattr(versions, name) for name in (
        "ticket_current_state", "first_response_distribution", "first_response_distribution_approx",
        "agent_backlog", "first_contact_resolution", "ticket_state_hours", "ticket_lifecycle",
        "response_working_hours", "resolution_time_curve", "customer_contact_sessions", "breach_reach_cube",
        "suggest_similar_tickets",
    )},
    "build_support_marts": runs.nightly_build,
    "build_clean_marts": runs.clean_build,
    "build_report_tables": runs.report_tables,
    "update_ticket_mart": runs.ticket_mart_update,
    "sla_analysis_report": runs.sla_report,
    "agent_performance_report": runs.agent_report,
    "stream_sla_by_priority": runs.sla_by_priority_stream,
    "stream_agent_weekly_performance": runs.agent_weekly_performance_stream,
    "stream_first_customer_comment": runs.first_customer_comment_stream,
    "stream_open_queue": runs.open_queue_stream,
    "stream_sla_alerts": runs.sla_alert_stream,
    "ingest_ticket_comments": runs.comment_ingest,
}


# Reports that can run on published marts, as functions of the table set.
REPORTS_ON_MARTS = {
    "sla_by_priority": lambda t: reports.sla_by_priority(t.fct_tickets),
    "sla_overview": lambda t: reports.sla_overview(t.fct_tickets),
    "sla_monthly_trend": lambda t: reports.sla_monthly_trend(t.fct_tickets),
    "csat_ttest": lambda t: reports.csat_ttest(t.fct_tickets),
    "agent_summary": lambda t: reports.agent_summary(t.fct_agent_performance),
    "team_performance": lambda t: reports.team_performance(t.fct_agent_performance),
    "level_performance": lambda t: reports.level_performance(t.fct_agent_performance),
    "sla_analysis_report": lambda t: build.sla_analysis_report(t.fct_tickets),
    "agent_performance_report": lambda t: build.agent_performance_report(t.fct_agent_performance),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deskpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("exports", nargs="?", help="folder holding <table>.parquet exports")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--marts", help="output folder of the nightly build: read marts from there")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.exports:
        parser.error("give a known job and an export folder")
    spark = SparkSession.builder.appName(f"deskpulse-{args.job}").getOrCreate()
    if args.marts:
        tables = SupportTables(spark, args.exports, marts_root=args.marts)
        if args.job in REPORTS_ON_MARTS:
            result = REPORTS_ON_MARTS[args.job](tables)
        else:
            parser.error(f"--marts applies to: {', '.join(sorted(REPORTS_ON_MARTS))}")
    else:
        result = JOBS[args.job](spark, args.exports)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
