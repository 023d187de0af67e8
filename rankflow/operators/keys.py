"""Key columns that identify ranked lists and their entries."""

LIST_KEYS = ["imp_date", "cid_title"]
ENTRY_KEYS = [*LIST_KEYS, "spu"]
PREFERENCE_LIST_KEYS = ["imp_date", "prefer_type", "prefer_name"]

# Maps each ranking's short name to its column in the rank collection.
RANK_COLUMNS = {"r1": "r1_operation", "r2": "r2_product_num", "r3": "r3_recommendation"}
