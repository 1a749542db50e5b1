"""Registry of built-in jobs by name, used by the CLI and schedulers."""

from tablecast.plans import (
    assisted,
    claims,
    clients,
    completions,
    forecasts,
    inventory,
    lineitems,
    offers,
    publishing,
    retraining,
    review_analysis,
    reviews,
    streams,
    ticket_loads,
    tickets,
    versions,
)

_JOB_FUNCTIONS = (
    tickets.ticket_sales_enriched,
    tickets.ticket_time_split,
    tickets.ticket_split_audit,
    tickets.cinema_daily_series,
    tickets.series_gap_report,
    tickets.holiday_weekend_profile,
    tickets.monthly_year_over_year,
    tickets.february_average_comparison,
    ticket_loads.ticket_facts_from_rules,
    ticket_loads.ticket_upload_typed_load,
    ticket_loads.ticket_append_with_defaults,
    ticket_loads.ticket_qty_update_where,
    ticket_loads.ticket_sales_sorted_export,
    publishing.ticket_catalog_publish,
    forecasts.senior_forecast_report,
    forecasts.senior_forecast_metrics,
    forecasts.ticket_type_forecast_report,
    forecasts.ticket_type_feature_importance,
    forecasts.cinema_forecast_batch,
    forecasts.cinema_forecast_horizon,
    forecasts.weekly_ticket_forecast,
    forecasts.takings_forecast_given_tickets,
    forecasts.running_total_forecast,
    forecasts.forecast_series_status,
    forecasts.forecast_interval_levels,
    forecasts.forecast_feature_importance,
    forecasts.forecast_backtest_metrics,
    forecasts.seasonal_naive_backtest,
    forecasts.forecast_against_naive,
    forecasts.forecast_refit_late_postings,
    forecasts.pooled_calendar_forecast,
    forecasts.sql_forecast_function,
    forecasts.sql_weekly_outlook,
    forecasts.sql_stored_forecast_rows,
    reviews.review_table_load,
    reviews.enrich_reviews,
    reviews.review_sentiment,
    reviews.review_translate,
    reviews.review_summarize,
    reviews.review_extract_answer,
    reviews.review_embeddings,
    reviews.learned_review_sentiment,
    reviews.sql_text_functions,
    reviews.review_pattern_search,
    reviews.review_titles,
    reviews.review_detail_cards,
    reviews.review_lookup_by_position,
    reviews.distinct_reviewers_approx,
    reviews.sentiment_and_tickets_by_month,
    review_analysis.learned_review_embeddings,
    review_analysis.review_answer_spans,
    review_analysis.review_phrase_translation,
    offers.offer_prompts,
    offers.generate_offers,
    offers.offer_write_back,
    offers.review_table_refresh,
    offers.offer_model_fan_out,
    completions.review_critique_completion,
    completions.review_completion_resume,
    completions.conversation_completion,
    completions.text_operators_with_model,
    assisted.language_model_enrichment,
    assisted.language_model_offer_emails,
    clients.policyholder_preview,
    clients.policyholder_merge,
    clients.encode_policyholders,
    clients.scheduled_feature_rebuild,
    clients.encode_with_frozen_codes,
    clients.encoder_code_shift,
    clients.claims_correlation_matrix,
    clients.claims_correlation_pairs,
    clients.claims_category_correlation,
    clients.claims_grouped_summary,
    clients.claims_quantiles_approx,
    clients.claims_baseline_mape,
    versions.feature_dataset_snapshot,
    versions.dataset_read_version,
    versions.dataset_version_comparison,
    versions.version_history,
    versions.default_version_lookup,
    claims.policyholder_random_split,
    claims.claims_boosted_regression,
    claims.claims_boosting_curve,
    claims.claims_feature_importance,
    claims.claims_grid_search,
    claims.claims_adaptive_search,
    claims.claims_model_training,
    claims.claims_batch_predict,
    claims.score_by_version,
    claims.model_save_versions,
    claims.model_version_comparison,
    claims.sql_claims_outlook,
    retraining.claims_retrain_promotion,
    inventory.stored_version_listing,
    lineitems.lineitem_total_price,
    lineitems.lineitem_total_price_row_pos,
    streams.stream_daily_ticket_totals,
    streams.stream_forecast_monitor,
    streams.stream_review_enrichment,
    streams.stream_current_offers,
    streams.stream_policyholder_upsert,
    streams.stream_feature_refresh,
    streams.stream_claims_scoring,
)

JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}
