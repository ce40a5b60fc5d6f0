"""Format rows as sentences using string templates."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report templates: "Province X has N markets" and "Product Y in province X averages Z yuan".
MARKET_COUNT_TEMPLATE = "{province}省市场数量有{market_count}个"
MEAN_PRICE_TEMPLATE = "{province}省的 {product} 产品的价格均值是 {avg_price} 元"
ROUNDED_MEAN_PRICE_TEMPLATE = (
    "{province}省的 {product} 产品的价格均值是 {price_text} 元"
)


def format_sentence(template: str) -> Column:
    """Render a template such as ``"{product} costs {price:.2f}"``, whose placeholders are column names.

    The format spec after the colon is a printf conversion. Number formatting is locale-independent,
    and missing values are rendered as ``null``.
    """
    pattern, columns = "", []
    for literal_text, column_name, format_spec, _ in Formatter().parse(template):
        pattern += literal_text.replace("%", "%%")
        if column_name is not None:
            pattern += f"%{format_spec or 's'}"
            columns.append(F.col(column_name))
    return F.format_string(pattern, *columns)
