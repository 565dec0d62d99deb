"""Key columns for catalog records. Ids are scoped to a shop."""

SHOP_KEY = ["shop_id"]
PRODUCT_KEY = ["shop_id", "product_id"]
VARIANT_KEY = ["shop_id", "variant_id"]
COLLECTION_KEY = ["shop_id", "collection_id"]
