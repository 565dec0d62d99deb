"""Product text features and the holdout split shared by the models."""

from feedloom.functions.text import ascii_lower, or_empty

# Term frequency weight per text field. A word in the description carries less signal than one in the title.
TEXT_WEIGHTS = {"title": 4, "productType": 8, "tags": 4, "description": 1}

# Split by product to prevent train/test leakage between variants of the same product.
IS_HOLDOUT = "product_id % 5 = 0"


def words(text: str) -> str:
    """Return SQL that splits ``text`` into alphanumeric tokens, with ASCII letters lowercased."""
    return (
        rf"regexp_extract_all({ascii_lower(or_empty(text))}, r'[\p{{L}}\p{{N}}]+', 0)"
    )


def _distinct_words(field: str) -> str:
    text = "array_join(product.tags, ' ')" if field == "tags" else f"product.{field}"
    return f"array_distinct({words(text)})"


def product_words() -> str:
    """Return SQL for the distinct words across all text fields of the ``product`` struct."""
    return f"array_distinct(concat({', '.join(map(_distinct_words, TEXT_WEIGHTS))}))"


def weighted_product_words() -> str:
    """Return SQL for a non-empty bag of words: each ``product`` text field's distinct words, repeated by its weight."""
    bags = (
        f"flatten(array_repeat({_distinct_words(field)}, {weight}))"
        for field, weight in TEXT_WEIGHTS.items()
    )
    return f"concat(array('<product>'), {', '.join(bags)})"
