from rankflow.operators.single_title import filter_sources_by_title
from tests.support.compare import assert_same_rows
from tests.support.tables import DAY, make_action, make_sources


def test_title_filter_matches_cids_regardless_of_json_encoding(spark):
    title_by_cid = {"ab": "T", "120": "T", "直-播": "T", "ac": "other"}
    snapshots = [
        dict(imp_hour=DAY * 100 + 23, cid=cid, b_title=title_by_cid[cid])
        for cid in title_by_cid
    ]
    matching_payloads = {
        '{"ref_pg":{"cid":"ac"},"cur_pg":{"cid":"ab"}}': "ab",
        '{"cur_pg": {"cid"\t:\r\n "ab"}}': "ab",
        '{"cur_pg":{"c\\u0069d":"\\u0061b"}}': "ab",
        '{"cur_pg":{"cid":120}}': "120",
        '{"cur_pg":{"cid":"直-播"}}': "直-播",
    }
    unmatched_payloads = [
        '{"ref_pg":{"cid":"ab"},"cur_pg":{"cid":"ac"}}',
        '{"cur_pg":{"cid":"a2"}}',
        None,
    ]
    actions = [
        make_action() | {"udf_kv": payload}
        for payload in [*matching_payloads, *unmatched_payloads]
    ]
    sources = make_sources(spark, app_actions=actions, content_snapshots=snapshots)
    assert_same_rows(
        filter_sources_by_title(sources, "T").app_actions.select("udf_kv", "cid"),
        matching_payloads.items(),
    )
