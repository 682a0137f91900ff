"""Registry of runnable jobs and queries, keyed by function name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from crewlens.jobs import (
    alerts,
    dashboard,
    executive,
    export_refresh,
    exports,
    governed,
    integration,
    merge,
    model_views,
    modelling,
    nightly,
    onboarding,
    publishing,
    pulled_sources,
    pulls,
    quality,
    snapshot,
    sql_report,
)
from crewlens.plans import extracts, identity, models, periods, reports, risk, tickets
from crewlens.streaming import (
    case_volume,
    department_alerts,
    identity_review,
    risk_upsert,
    ticket_summary,
)

# A job takes a SparkSession, a data directory and optional keyword arguments.
Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "The nightly chain": (
        nightly.nightly_refresh,
        export_refresh.refresh_from_exports,
        snapshot.load_source_tables,
        pulls.ingest_api_pulls,
        publishing.publish_sql_reports,
        integration.integrate_and_validate,
        modelling.model_and_anomalies,
        executive.executive_report,
        dashboard.dashboard_dataset_refresh,
    ),
    "Loading and exporting": (
        onboarding.load_csv_files,
        onboarding.onboard_business_unit,
        exports.load_source_exports,
        exports.export_quarantine,
        exports.case_listing,
        extracts.employee_export_rows,
        extracts.pulled_employee_records,
        extracts.payload_reconciliation,
        extracts.pull_drift,
        extracts.employees_filtered,
        extracts.candidates_filtered,
        pulled_sources.integrate_pulled_records,
        merge.merge_hris_updates,
        merge.employee_history,
    ),
    "Standard reports": (
        reports.turnover_overall,
        reports.turnover_by_dept,
        reports.turnover_by_tenure,
        reports.department_counts,
        reports.comp_analysis,
        reports.engagement_by_dept,
        reports.overtime_by_dept,
        reports.promotion_gap,
        reports.time_to_hire,
        reports.time_to_hire_median,
        reports.approx_time_to_hire_percentiles,
        reports.hire_source_effectiveness,
        reports.hiring_source_summary,
        reports.ticket_vs_attrition,
        reports.ticket_vs_attrition_null_safe,
        publishing.department_summary,
        sql_report.sql_text_report,
    ),
    "Identity and data quality": (
        quality.data_quality_report,
        quality.quality_audit_trail,
        quality.domain_audit,
        quality.spell_audit,
        identity.match_pass_rate,
        identity.nickname_resolved_match,
        identity.missing_link_suggestions,
        identity.duplicate_candidates,
        identity.email_key_check,
        identity.key_audit,
        identity.identity_clusters,
    ),
    "Tickets": (
        tickets.case_summary,
        tickets.case_category_counts,
        tickets.case_coverage,
        tickets.employee_ticket_counts,
        tickets.email_collisions,
        tickets.ticket_rate_gap,
        tickets.approx_distinct_requesters,
        tickets.approx_frequent_requesters,
    ),
    "Metrics over time": (
        periods.headcount_by_month,
        periods.turnover_by_month,
        periods.first_year_retention,
        periods.retention_curve,
        periods.case_volume_by_month,
        periods.cases_before_separation,
        periods.department_monthly_signals,
    ),
    "Rule-based risk and anomalies": (
        risk.rule_risk_score,
        risk.rule_driver_importance,
        risk.rule_roc_auc,
        risk.rule_precision_at_k,
        risk.risk_calibration,
        risk.risk_segment_counts,
        risk.risk_segment_moves,
        risk.kpi_by_department,
        risk.avg_risk_by_tenure,
        risk.salary_risk_bins,
        risk.hire_source_risk,
        risk.high_risk_list,
        risk.department_breakdown,
        risk.department_anomalies,
        alerts.anomaly_alerts,
    ),
    "Learned models": (
        models.feature_matrix,
        models.stratified_split,
        models.logistic_signal_weights,
        models.logistic_driver_importance,
        models.out_of_fold_risk_scores,
        models.six_month_resignation_risk,
        modelling.attrition_model_metrics,
        modelling.shap_feature_importance,
        modelling.employee_risk_drivers,
        modelling.top_attrition_drivers,
        modelling.score_updates_with_saved_model,
        model_views.publish_model_views,
    ),
    "Governed views": (
        governed.tier1_department_metrics,
        governed.tier2_risk_view,
        governed.analytics_ready_governed,
        governed.employee_directory,
        reports.engagement_suppressed,
    ),
    "Streams": (
        ticket_summary.stream_payload_ticket_summary,
        department_alerts.stream_department_alerts,
        case_volume.stream_daily_case_volume,
        risk_upsert.stream_risk_upsert,
        identity_review.stream_identity_review,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0]
