"""Map each query that can be expressed in SQL to its reference SQL statement."""

from growthmill.plans.acquisition import queries as acquisition
from growthmill.plans.acquisition import sql as acquisition_sql
from growthmill.plans.billing import queries as billing
from growthmill.plans.billing import sql as billing_sql
from growthmill.plans.experiment import queries as experiment
from growthmill.plans.experiment import sql as experiment_sql
from growthmill.plans.listings import queries as listings
from growthmill.plans.listings import sql as listings_sql
from growthmill.plans.ltv import queries as ltv
from growthmill.plans.ltv import sql as ltv_sql
from growthmill.plans.quality import queries as quality
from growthmill.plans.quality import sql as quality_sql
from growthmill.plans.store import queries as store
from growthmill.plans.store import sql as store_sql
from growthmill.plans.subscriptions import queries as subscriptions
from growthmill.plans.subscriptions import sql as subscriptions_sql
from growthmill.plans.titles import queries as titles
from growthmill.plans.titles import sql as titles_sql
from growthmill.streaming import queries as streaming
from growthmill.streaming import sql as streaming_sql

# Read-only queries.
QUERIES = {
    acquisition.clean_installs: acquisition_sql.CLEAN_INSTALLS,
    acquisition.clean_cards: acquisition_sql.CLEAN_CARDS,
    acquisition.install_id_conflicts: acquisition_sql.INSTALL_ID_CONFLICTS,
    acquisition.install_id_claims: acquisition_sql.INSTALL_ID_CLAIMS,
    acquisition.missing_dates: acquisition_sql.MISSING_DATES,
    acquisition.reinstall_rate_daily: acquisition_sql.REINSTALL_RATE_DAILY,
    acquisition.reinstall_rate_by_source: acquisition_sql.REINSTALL_RATE_BY_SOURCE,
    acquisition.conversion_daily: acquisition_sql.CONVERSION_DAILY,
    acquisition.conversion_daily_by_os: acquisition_sql.CONVERSION_DAILY_BY_OS,
    acquisition.conversion_by_os: acquisition_sql.CONVERSION_BY_OS,
    acquisition.conversion_overall: acquisition_sql.CONVERSION_OVERALL,
    acquisition.activation_delays: acquisition_sql.ACTIVATION_DELAYS,
    acquisition.cac_by_cohort: acquisition_sql.CAC_BY_COHORT,
    acquisition.recent_activations: acquisition_sql.RECENT_ACTIVATIONS,
    acquisition.approval_rates: acquisition_sql.APPROVAL_RATES,
    acquisition.first_touch_attribution: acquisition_sql.FIRST_TOUCH_ATTRIBUTION,
    acquisition.roi_by_source: acquisition_sql.ROI_BY_SOURCE,
    acquisition.acquisition_daily_scorecard: acquisition_sql.DAILY_SCORECARD,
    billing.priced_clicks: billing_sql.PRICED_CLICKS,
    billing.click_revenue: billing_sql.CLICK_REVENUE,
    billing.click_revenue_ranked: billing_sql.CLICK_REVENUE_ONCE_PER_INSTANT,
    billing.revenue_by_root_category: billing_sql.REVENUE_BY_ROOT_CATEGORY,
    billing.category_subtree_revenue: billing_sql.SUBTREE_REVENUE,
    billing.click_billing_reconciliation: billing_sql.BILLING_RECONCILIATION,
    billing.price_history: billing_sql.PRICE_HISTORY,
    billing.category_roots: billing_sql.CATEGORY_ROOTS,
    billing.category_tree_audit: billing_sql.ROOTLESS_CATEGORIES,
    subscriptions.payment_funnel: subscriptions_sql.PAYMENT_FUNNEL,
    subscriptions.trial_conversion: subscriptions_sql.TRIAL_CONVERSION,
    subscriptions.renewal_retention: subscriptions_sql.RENEWAL_RETENTION,
    subscriptions.subscription_bounds: subscriptions_sql.SUBSCRIPTION_BOUNDS,
    subscriptions.active_subscriptions: subscriptions_sql.ACTIVE_SUBSCRIPTIONS,
    subscriptions.user_purchase_summary: subscriptions_sql.USER_SUMMARY,
    subscriptions.refund_reconciliation: subscriptions_sql.REFUND_RECONCILIATION,
    subscriptions.billing_feed_lateness: subscriptions_sql.LOSSES_BY_ALLOWED_LATENESS,
    ltv.cohort_assign: ltv_sql.COHORT_EVENTS,
    ltv.cohort_ltv: ltv_sql.COHORT_LTV,
    ltv.ltv_forecast: ltv_sql.LINEAR_FORECAST,
    ltv.ltv_fit_quality: ltv_sql.FIT_QUALITY,
    ltv.ltv_holdout_validation: ltv_sql.HOLDOUT_VALIDATION,
    ltv.ltv_curve_forecast: ltv_sql.CURVE_FORECAST,
    ltv.ltv_pooled_forecast: ltv_sql.POOLED_FORECAST,
    ltv.ltv_matrix: ltv_sql.LTV_MATRIX,
    ltv.ltv_percent_of_month0: ltv_sql.PERCENT_OF_FIRST_MONTH,
    experiment.ab_conversion_summary: experiment_sql.CONVERSION_SUMMARY,
    experiment.ab_exposure_response: experiment_sql.EXPOSURE_RESPONSE,
    experiment.ab_lift: experiment_sql.OVERALL_LIFT,
    experiment.ab_segment_lift: experiment_sql.SEGMENT_LIFT,
    quality.duplicate_audit: quality_sql.DUPLICATE_COUNTS,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.numeric_summary: quality_sql.NUMERIC_SUMMARY,
    quality.category_domains: quality_sql.CATEGORY_DOMAINS,
    quality.whitespace_audit: quality_sql.WHITESPACE_COUNTS,
    quality.primary_key_audit: quality_sql.KEY_VIOLATIONS,
    quality.foreign_key_audit: quality_sql.ORPHANED_FOREIGN_KEYS,
    quality.unmatched_key_counts: quality_sql.UNMATCHED_KEY_COUNTS,
    quality.jobs_never_repriced: quality_sql.JOBS_NEVER_REPRICED,
    listings.listing_anomalies: listings_sql.LISTING_ANOMALIES,
    listings.listing_price_histogram: listings_sql.PRICE_HISTOGRAM,
    listings.price_percentiles: listings_sql.PRICE_PERCENTILES,
    titles.csv_round_trip: titles_sql.TITLES_AFTER_CSV,
    titles.title_forward_fill: titles_sql.FILLED_DATES,
    titles.title_anomalies: titles_sql.TITLE_ANOMALIES,
    titles.content_type_counts: titles_sql.TYPE_COUNTS,
    titles.top_genres: titles_sql.TOP_GENRES,
    titles.top_genres_by_type: titles_sql.TOP_GENRES_BY_TYPE,
    titles.top_countries: titles_sql.TOP_COUNTRIES,
    titles.top_directors_by_type: titles_sql.TOP_DIRECTORS_BY_TYPE,
    titles.rating_distribution: titles_sql.RATING_DISTRIBUTION,
    titles.releases_per_year: titles_sql.RELEASES_PER_YEAR,
    titles.genre_word_frequencies: titles_sql.GENRE_WORD_FREQUENCIES,
    store.store_catalogue_listing: store_sql.CATALOGUE_LISTING,
    store.store_genre_buyers: store_sql.GENRE_BUYERS,
    store.store_invoices_per_customer: store_sql.INVOICES_PER_CUSTOMER,
    store.store_top_customer_countries: store_sql.TOP_CUSTOMER_COUNTRIES,
    store.store_large_genres: store_sql.LARGE_GENRES,
    store.revenue_by_genre: store_sql.REVENUE_BY_GENRE,
}

# Queries that run a job end to end and return part of its persisted output.
JOBS = {
    acquisition.acquisition_report: acquisition_sql.ROI_BY_SOURCE,
    billing.click_billing_report: billing_sql.REVENUE_BY_ROOT_CATEGORY,
    billing.job_price_merge: billing_sql.JOBS_AFTER_PRICE_MERGE,
    subscriptions.subscription_report: subscriptions_sql.USER_SUMMARY,
    subscriptions.subscription_events_load: subscriptions_sql.MONTHLY_LOAD_SUMMARY,
    subscriptions.recurring_revenue_report: subscriptions_sql.MONTHLY_MRR_MOVEMENTS,
    ltv.ltv_forecast_report: ltv_sql.ACTUAL_AND_FORECAST,
    ltv.cohort_ltv_incremental: ltv_sql.LTV_BEFORE_AND_AFTER_REFRESH,
    listings.clean_listings: listings_sql.CLEAN_LISTINGS,
    listings.listing_snapshot_merge: listings_sql.CURRENT_ROOMS,
    titles.clean_titles: titles_sql.CLEAN_TITLES,
    titles.catalogue_report: titles_sql.CATALOGUE_OVERVIEW,
    store.store_sales_report: store_sql.REVENUE_BY_GENRE,
    streaming.stream_click_revenue: billing_sql.DAILY_JOB_REVENUE,
    streaming.stream_click_dedup: streaming_sql.HOURLY_DISTINCT_CLICKS,
    streaming.stream_first_installs: acquisition_sql.FIRST_INSTALLS,
    streaming.stream_install_activations: streaming_sql.INSTALL_ACTIVATIONS,
    streaming.stream_subscription_state: subscriptions_sql.SUBSCRIPTION_STATES,
    streaming.stream_ab_monitor: streaming_sql.CONVERSION_WITH_ERROR,
}
