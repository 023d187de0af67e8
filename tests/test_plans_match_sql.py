"""Compare each SQL-expressible predefined query with its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rankflow.operators.groups import MAX_GROUP_ROWS_KEY
from rankflow.plans import (
    agreement,
    audits,
    display,
    distances,
    inputs,
    ranks,
    sales,
    scoreboard,
    similarity,
    stored,
    trends,
    upkeep,
)
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    agreement.rank_coverage: agreement.RANK_COVERAGE_SQL,
    agreement.shared_correlations: agreement.SHARED_CORRELATIONS_SQL,
    agreement.kendall_correlations: agreement.KENDALL_CORRELATIONS_SQL,
    agreement.distances_with_ties: agreement.DISTANCES_WITH_TIES_SQL,
    agreement.top_ten_overlap: agreement.TOP_TEN_OVERLAP_SQL,
    agreement.sales_ndcg: agreement.SALES_NDCG_SQL,
    agreement.preference_type_agreement: agreement.PREFERENCE_TYPE_AGREEMENT_SQL,
    audits.source_readiness: audits.SOURCE_READINESS_SQL,
    audits.impression_outcomes: audits.IMPRESSION_OUTCOMES_SQL,
    audits.sales_reconciliation: audits.SALES_RECONCILIATION_SQL,
    audits.mapping_audit: audits.MAPPING_AUDIT_SQL,
    audits.collection_audit: audits.COLLECTION_AUDIT_SQL,
    display.list_visits: display.LIST_VISITS_SQL,
    display.slot_funnel: display.SLOT_FUNNEL_SQL,
    display.conversion_ranks: display.CONVERSION_RANKS_SQL,
    display.net_position_ranks: display.NET_POSITION_RANKS_SQL,
    display.click_ranks: display.CLICK_RANKS_SQL,
    display.order_slot_attribution: display.ORDER_SLOT_ATTRIBUTION_SQL,
    display.slot_quantiles: display.SLOT_QUANTILES_SQL,
    distances.compared_rows: distances.COMPARED_ROWS_SQL,
    distances.measured_rows: distances.MEASURED_ROWS_SQL,
    distances.filled_positions: distances.FILLED_POSITIONS_SQL,
    distances.filled_sales: distances.FILLED_SALES_SQL,
    distances.filled_preferences: distances.FILLED_PREFERENCES_SQL,
    distances.ranks_filled: distances.RANKS_FILLED_SQL,
    distances.report_ranks: distances.REPORT_RANKS_SQL,
    distances.position_sales_distance: distances.POSITION_SALES_DISTANCE_SQL,
    distances.sales_preference_distance: distances.SALES_PREFERENCE_DISTANCE_SQL,
    distances.position_preference_distance: distances.POSITION_PREFERENCE_DISTANCE_SQL,
    distances.title_disagreement: distances.TITLE_DISAGREEMENT_SQL,
    distances.disagreement_by_title: distances.DISAGREEMENT_BY_TITLE_SQL,
    distances.disagreement_missing_last: distances.DISAGREEMENT_MISSING_LAST_SQL,
    inputs.parsed_action_fields: inputs.PARSED_ACTION_FIELDS_SQL,
    inputs.card_impressions: inputs.CARD_IMPRESSIONS_SQL,
    inputs.daily_content: inputs.DAILY_CONTENT_SQL,
    inputs.daily_goods: inputs.DAILY_GOODS_SQL,
    inputs.distinct_mapping: inputs.DISTINCT_MAPPING_SQL,
    inputs.titled_impressions: inputs.TITLED_IMPRESSIONS_SQL,
    inputs.impressions_enriched: inputs.IMPRESSIONS_ENRICHED_SQL,
    inputs.impressions_per_slot: inputs.IMPRESSIONS_PER_SLOT_SQL,
    inputs.impressions_per_spu: inputs.IMPRESSIONS_PER_SPU_SQL,
    inputs.paid_orders: inputs.PAID_ORDERS_SQL,
    inputs.paid_orders_enriched: inputs.PAID_ORDERS_ENRICHED_SQL,
    ranks.mean_positions: ranks.MEAN_POSITIONS_SQL,
    ranks.position_ranks: ranks.POSITION_RANKS_SQL,
    ranks.position_ranks_as_of: ranks.POSITION_RANKS_AS_OF_SQL,
    ranks.units_sold: ranks.UNITS_SOLD_SQL,
    ranks.sales_ranks: ranks.SALES_RANKS_SQL,
    ranks.preference_ranks: ranks.PREFERENCE_RANKS_SQL,
    ranks.position_and_sales_ranks: ranks.POSITION_AND_SALES_RANKS_SQL,
    ranks.rank_collection: ranks.RANK_COLLECTION_SQL,
    ranks.merged_ranks: ranks.MERGED_RANKS_SQL,
    sales.top_seller_streaks: sales.TOP_SELLER_STREAKS_SQL,
    sales.trailing_week_sales_ranks: sales.TRAILING_WEEK_SALES_RANKS_SQL,
    sales.sales_rollup: sales.SALES_ROLLUP_SQL,
    scoreboard.recommender_scoreboard: scoreboard.RECOMMENDER_SCOREBOARD_SQL,
    scoreboard.largest_gaps: scoreboard.LARGEST_GAPS_SQL,
    scoreboard.disagreement_alerts: scoreboard.DISAGREEMENT_ALERTS_SQL,
    similarity.spu_families: similarity.SPU_FAMILIES_SQL,
    similarity.titles_with_similar_assortments: similarity.SIMILAR_TITLES_SQL,
    stored.position_rank_job: ranks.POSITION_RANKS_SQL,
    stored.sales_rank_job: ranks.SALES_RANKS_SQL,
    stored.preference_rank_job: ranks.PREFERENCE_RANKS_SQL,
    stored.rank_collection_job: ranks.RANK_COLLECTION_SQL,
    stored.rank_disagreement_report: distances.TITLE_DISAGREEMENT_SQL,
    stored.daily_run_manifest: stored.DAILY_RUN_MANIFEST_SQL,
    stored.mean_ranks_by_sql: stored.MEAN_RANKS_SQL,
    stored.published_collection: stored.PUBLISHED_COLLECTION_SQL,
    stored.rebuilt_collection: ranks.RANK_COLLECTION_SQL,
    stored.sales_ranks_after_rerun: ranks.SALES_RANKS_SQL,
    stored.published_recommendations: stored.RECOMMENDED_LISTS_SQL,
    stored.list_sizes_by_sql: stored.LIST_SIZES_SQL,
    trends.rank_stability: trends.RANK_STABILITY_SQL,
    trends.preference_lead_lag: trends.PREFERENCE_LEAD_LAG_SQL,
    trends.weekly_disagreement: trends.WEEKLY_DISAGREEMENT_SQL,
    trends.assortment_gaps: trends.ASSORTMENT_GAPS_SQL,
    trends.slot_move_effect: trends.SLOT_MOVE_EFFECT_SQL,
    upkeep.current_orders: upkeep.CURRENT_ORDERS_SQL,
    upkeep.current_goods: upkeep.CURRENT_GOODS_SQL,
    upkeep.title_history: upkeep.TITLE_HISTORY_SQL,
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Return a future per selected query. Run concurrently, as each leaves most cores idle."""

    def compare_with_sql(query):
        assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    queries = [item.callspec.params["query"] for item in selected]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare_with_sql, query) for query in queries}


@parametrize_queries(*SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(comparisons, query):
    comparisons[query].result()


@parametrize_queries(
    distances.ranks_filled,
    agreement.shared_correlations,
    agreement.top_ten_overlap,
    display.slot_quantiles,
    stored.rank_collection_job,
)
def test_matches_sql_when_large_groups_are_split(spark, configure, odd_dir, query):
    configure(MAX_GROUP_ROWS_KEY, 8 if query is display.slot_quantiles else 20)
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@parametrize_queries(
    inputs.impressions_enriched,
    ranks.merged_ranks,
    distances.disagreement_by_title,
    stored.rank_disagreement_report,
    display.order_slot_attribution,
    similarity.spu_families,
)
def test_matches_sql_on_sample_tables(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
