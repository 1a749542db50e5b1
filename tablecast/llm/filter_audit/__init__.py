"""Audit document filter overlap with per-ordering removal counts and Shapley attribution."""

from tablecast.llm.filter_audit.filters import with_copy_flag, with_text_counts
from tablecast.llm.filter_audit.report import order_report
from tablecast.llm.filter_audit.survival import SubsetSurvivors

__all__ = ["SubsetSurvivors", "order_report", "with_copy_flag", "with_text_counts"]
