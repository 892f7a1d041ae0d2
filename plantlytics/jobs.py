"""Registry of jobs by name, used by the CLI and schedulers."""

from plantlytics.incremental import attendance as stored_attendance
from plantlytics.incremental import transfers as stored_transfers
from plantlytics.models import (
    expense_accounts,
    order_ranking,
    shift_starts,
    spend_forecast,
    work_time,
)
from plantlytics.plans import export, suite
from plantlytics.plans.finance import budgets, currency, expenses, ledger
from plantlytics.plans.production import (
    as_built,
    attribution,
    genealogy,
    labor,
    orders,
    stages,
    structure,
    supply,
    unfinished,
)
from plantlytics.plans.quality import integrity, validation
from plantlytics.plans.warehouse import sketches, stock, transfers
from plantlytics.plans.workforce import (
    attendance,
    breaks,
    overtime,
    overtime_reports,
    payroll,
    shifts,
)
from plantlytics.streaming import budgets as budget_stream
from plantlytics.streaming import labor as labor_stream
from plantlytics.streaming import overtime as overtime_stream
from plantlytics.streaming import punches as punch_streams
from plantlytics.streaming import transfers as transfer_stream

_JOBS = (
    attendance.attendance_reconciliation,
    attendance.daily_punch_bounds,
    attendance.net_work_hours,
    attendance.indirect_hours,
    attendance.imputed_departures,
    attendance.work_time_overlap,
    attendance.monthly_attendance_summary,
    attendance.missing_attendance_streaks,
    breaks.daily_breaks,
    shifts.shift_sessions,
    shifts.hourly_presence,
    shifts.short_rest_periods,
    shifts.unrequested_overtime,
    shifts.work_presence_check,
    overtime.overtime_requests,
    overtime.generated_punches,
    overtime.actual_overtime,
    overtime.overlapping_overtime,
    overtime_reports.overtime_register,
    overtime_reports.overtime_net_hours,
    overtime_reports.overtime_by_order,
    overtime_reports.overtime_year_to_date,
    overtime_reports.overtime_cost,
    payroll.payroll_roster,
    payroll.payroll_against_ledger,
    expenses.cost_center_expenses,
    expenses.top_suppliers,
    expenses.expense_report_bridge,
    budgets.budget_drawdown,
    budgets.monthly_budget_burn,
    currency.converted_moves,
    currency.monthly_converted_expenses,
    currency.rate_gaps,
    ledger.trial_balance,
    ledger.document_posting_check,
    ledger.duplicate_invoices,
    labor.labor_variance,
    labor.labor_variance_by_order,
    labor.order_labor_totals,
    unfinished.work_in_progress,
    stages.stage_time_comparison,
    stages.workplace_efficiency,
    stages.labor_outliers,
    stages.approx_variance_quantiles,
    stages.stage_queue_times,
    orders.order_machines,
    genealogy.batch_genealogy,
    genealogy.genealogy_paths,
    genealogy.batch_rolled_up_labor,
    genealogy.material_recall_trace,
    genealogy.batch_families,
    structure.bom_where_used,
    structure.operation_where_used,
    structure.bom_cycles,
    as_built.as_built_check,
    supply.supply_closure,
    supply.linked_orders,
    supply.batch_order_summary,
    supply.planning_walk,
    attribution.order_candidates,
    attribution.plan_number_candidates,
    attribution.nearest_batch_candidate,
    attribution.best_order,
    transfers.position_transfers,
    transfers.effective_stock_moves,
    transfers.transfer_groups,
    transfers.balanced_transfers,
    transfers.position_flows,
    stock.stock_running_balance,
    stock.position_stock,
    stock.stock_age,
    stock.reversal_audit,
    sketches.approx_transfer_documents,
    sketches.frequent_moved_goods,
    validation.attribute_validation,
    integrity.reference_audit,
    suite.report_suite_run,
    export.localized_report_export,
    stored_attendance.attendance_reconciliation_upsert,
    stored_transfers.position_transfers_refresh,
    punch_streams.stream_punch_bounds,
    punch_streams.stream_current_presence,
    punch_streams.stream_break_pairs,
    overtime_stream.stream_overtime_departures,
    budget_stream.stream_budget_spend,
    transfer_stream.stream_balanced_transfers,
    labor_stream.stream_labor_windows,
    work_time.standard_time_fit,
    work_time.work_minutes_prediction,
    expense_accounts.expense_account_suggestion,
    shift_starts.shift_start_clusters,
    spend_forecast.year_end_spend_forecast,
    order_ranking.order_attribution_model,
)

JOBS = {job.__name__: job for job in _JOBS}
