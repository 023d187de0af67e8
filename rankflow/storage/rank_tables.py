"""Definitions of the rank tables maintained by the daily run."""

from rankflow.functions.distances import RANK_PAIRS
from rankflow.storage.table import Field, Table

DAY_FIELD = Field("imp_date", "bigint", "Day, as yyyyMMdd")
TITLE_FIELD = Field(
    "cid_title", "string", "Content title; null if the content is unknown"
)
SPU_FIELD = Field(
    "spu", "string", "Product line, or the product title if it belongs to none"
)

POSITION_RANK = Table(
    "position_rank",
    "SPUs under each title, ranked by where the operators displayed them",
    (
        DAY_FIELD,
        TITLE_FIELD,
        SPU_FIELD,
        Field(
            "new_item_idx",
            "double",
            "Mean display slot over the impressions, counted from 1",
        ),
        Field(
            "rank_num", "bigint", "Rank within day and title; 1 is displayed highest"
        ),
    ),
    sort_by=("cid_title", "rank_num"),
)

SALES_RANK = Table(
    "sales_rank",
    "SPUs under each title, ranked by the units paid for that day",
    (
        DAY_FIELD,
        TITLE_FIELD,
        SPU_FIELD,
        Field("tot_product_num", "bigint", "Units paid for"),
        Field("rank_num", "bigint", "Rank within day and title; 1 sold most"),
    ),
    sort_by=("cid_title", "rank_num"),
)

PREFERENCE_RANK = Table(
    "preference_rank",
    "SPUs of each title or franchise, ranked by the recommender's grade",
    (
        DAY_FIELD,
        Field(
            "prefer_type",
            "string",
            "video_interest for a title, ip_interest for a franchise",
        ),
        Field("prefer_name", "string", "Name of the title or franchise"),
        Field("spu", "string", "Product line"),
        Field("grade", "double", "Preference; higher is better"),
        Field(
            "rank_num", "bigint", "Rank within day, type and name; 1 is graded highest"
        ),
    ),
    sort_by=("prefer_type", "prefer_name", "rank_num"),
)

RANK_COLLECTION = Table(
    "rank_collection",
    "The position, sales and preference ranks side by side",
    (
        DAY_FIELD,
        TITLE_FIELD,
        SPU_FIELD,
        Field("r1_operation", "bigint", "Position rank; null if not displayed"),
        Field("r2_product_num", "bigint", "Sales rank; null if not sold"),
        Field("r3_recommendation", "bigint", "Preference rank; null if not graded"),
    ),
    sort_by=("cid_title", "r1_operation"),
)

RANK_DISTANCES = Table(
    "rank_distances",
    "Normalised footrule distances between position (r1), sales (r2) and preference (r3) ranks",
    (
        DAY_FIELD,
        TITLE_FIELD,
        Field("n", "bigint", "Rows compared"),
        *(Field(pair, "double", "Distance; null if n is 1") for pair in RANK_PAIRS),
    ),
    sort_by=("cid_title",),
)

RANK_TABLES = (
    POSITION_RANK,
    SALES_RANK,
    PREFERENCE_RANK,
    RANK_COLLECTION,
    RANK_DISTANCES,
)
