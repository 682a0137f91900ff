"""Map each job name to the SQL statement that produces its result."""

from crewlens.jobs import results_sql as jobs_sql
from crewlens.plans import (
    extracts_sql,
    identity_sql,
    models_sql,
    periods_sql,
    reports_sql,
    risk_sql,
    tickets_sql,
)
from crewlens.streaming import results_sql as streams_sql

STATEMENTS = {
    "employee_history": jobs_sql.EMPLOYEE_HISTORY,
    "integrate_pulled_records": jobs_sql.INTEGRATED_PULLS,
    "retention_curve": periods_sql.RETENTION_CURVE,
    "sql_text_report": jobs_sql.TICKETS_AND_ATTRITION,
    "turnover_overall": reports_sql.TURNOVER_OVERALL,
    "turnover_by_dept": reports_sql.TURNOVER_BY_DEPT,
    "turnover_by_tenure": reports_sql.TURNOVER_BY_TENURE,
    "department_counts": reports_sql.DEPARTMENT_COUNTS,
    "comp_analysis": reports_sql.COMP_ANALYSIS,
    "engagement_by_dept": reports_sql.ENGAGEMENT_BY_DEPT,
    "engagement_suppressed": reports_sql.ENGAGEMENT_SUPPRESSED,
    "overtime_by_dept": reports_sql.OVERTIME_BY_DEPT,
    "promotion_gap": reports_sql.PROMOTION_GAP,
    "time_to_hire": reports_sql.TIME_TO_HIRE,
    "time_to_hire_median": reports_sql.TIME_TO_HIRE_MEDIAN,
    "hire_source_effectiveness": reports_sql.HIRE_SOURCE_EFFECTIVENESS,
    "hiring_source_summary": reports_sql.HIRING_SOURCE_SUMMARY,
    "ticket_vs_attrition": reports_sql.TICKET_VS_ATTRITION,
    "ticket_vs_attrition_null_safe": reports_sql.TICKET_VS_ATTRITION_NULL_SAFE,
    "employee_export_rows": extracts_sql.EMPLOYEE_EXPORT_ROWS,
    "pulled_employee_records": extracts_sql.PULLED_EMPLOYEE_RECORDS,
    "payload_reconciliation": extracts_sql.PAYLOAD_RECONCILIATION,
    "pull_drift": extracts_sql.PULL_DRIFT,
    "employees_filtered": extracts_sql.EMPLOYEES_FILTERED,
    "candidates_filtered": extracts_sql.CANDIDATES_FILTERED,
    "match_pass_rate": identity_sql.MATCH_PASS_RATE,
    "nickname_resolved_match": identity_sql.NICKNAME_RESOLVED_MATCH,
    "missing_link_suggestions": identity_sql.MISSING_LINK_SUGGESTIONS,
    "duplicate_candidates": identity_sql.DUPLICATE_CANDIDATES,
    "email_key_check": identity_sql.EMAIL_KEY_CHECK,
    "key_audit": identity_sql.KEY_AUDIT,
    "identity_clusters": identity_sql.IDENTITY_CLUSTERS,
    "feature_matrix": models_sql.FEATURE_MATRIX,
    "headcount_by_month": periods_sql.HEADCOUNT_BY_MONTH,
    "turnover_by_month": periods_sql.TURNOVER_BY_MONTH,
    "first_year_retention": periods_sql.FIRST_YEAR_RETENTION,
    "case_volume_by_month": periods_sql.CASE_VOLUME_BY_MONTH,
    "cases_before_separation": periods_sql.CASES_BEFORE_SEPARATION,
    "department_monthly_signals": periods_sql.DEPARTMENT_MONTHLY_SIGNALS,
    "rule_risk_score": risk_sql.RULE_RISK_SCORE,
    "rule_driver_importance": risk_sql.RULE_DRIVER_IMPORTANCE,
    "rule_roc_auc": risk_sql.RULE_ROC_AUC,
    "rule_precision_at_k": risk_sql.RULE_PRECISION_AT_K,
    "risk_calibration": risk_sql.RISK_CALIBRATION,
    "risk_segment_counts": risk_sql.RISK_SEGMENT_COUNTS,
    "risk_segment_moves": risk_sql.RISK_SEGMENT_MOVES,
    "kpi_by_department": risk_sql.KPI_BY_DEPARTMENT,
    "avg_risk_by_tenure": risk_sql.AVG_RISK_BY_TENURE,
    "salary_risk_bins": risk_sql.SALARY_RISK_BINS,
    "hire_source_risk": risk_sql.HIRE_SOURCE_RISK,
    "high_risk_list": risk_sql.HIGH_RISK_LIST,
    "department_breakdown": risk_sql.DEPARTMENT_BREAKDOWN,
    "department_anomalies": risk_sql.DEPARTMENT_ANOMALIES,
    "case_summary": tickets_sql.CASE_SUMMARY,
    "case_category_counts": tickets_sql.CASE_CATEGORY_COUNTS,
    "case_coverage": tickets_sql.CASE_COVERAGE,
    "employee_ticket_counts": tickets_sql.EMPLOYEE_TICKET_COUNTS,
    "email_collisions": tickets_sql.EMAIL_COLLISIONS,
    "ticket_rate_gap": tickets_sql.TICKET_RATE_GAP,
    "approx_frequent_requesters": tickets_sql.FREQUENT_REQUESTERS,
    "load_source_tables": jobs_sql.SOURCE_ROW_COUNTS,
    "load_source_exports": jobs_sql.EXPORT_LOAD_COUNTS,
    "onboard_business_unit": jobs_sql.ONBOARDING_OUTCOMES,
    "export_quarantine": jobs_sql.EXPORT_QUARANTINE,
    "case_listing": jobs_sql.CASE_LISTING,
    "ingest_api_pulls": jobs_sql.PULL_COUNTS,
    "merge_hris_updates": jobs_sql.MERGED_EMPLOYEES,
    "integrate_and_validate": jobs_sql.INTEGRATED_EMPLOYEES,
    "data_quality_report": jobs_sql.DATA_QUALITY_REPORT,
    "quality_audit_trail": jobs_sql.QUALITY_AUDIT_TRAIL,
    "domain_audit": jobs_sql.DOMAIN_AUDIT,
    "spell_audit": jobs_sql.SPELL_AUDIT,
    "publish_sql_reports": jobs_sql.REPORT_TOTALS,
    "department_summary": jobs_sql.DEPARTMENT_SUMMARY,
    "anomaly_alerts": jobs_sql.ANOMALY_ALERTS,
    "executive_report": jobs_sql.EXECUTIVE_SUMMARY,
    "dashboard_dataset_refresh": jobs_sql.DASHBOARD_FACT,
    "tier1_department_metrics": jobs_sql.TIER1_DEPARTMENT_METRICS,
    "tier2_risk_view": jobs_sql.TIER2_RISK_VIEW,
    "analytics_ready_governed": jobs_sql.ANALYTICS_READY_GOVERNED,
    "employee_directory": jobs_sql.EMPLOYEE_DIRECTORY,
    "stream_daily_case_volume": streams_sql.DAILY_CASE_VOLUME,
    "stream_department_alerts": streams_sql.DEPARTMENT_FLAGS,
    "stream_identity_review": streams_sql.IDENTITY_REVIEW_QUEUE,
    "stream_risk_upsert": streams_sql.CURRENT_RISK,
    "stream_payload_ticket_summary": streams_sql.PULLED_TICKET_SUMMARY,
}
