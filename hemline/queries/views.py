"""SQL views of the cleaned feeds and warehouse tables, used as CTEs by the queries' SQL equivalents."""

import re

from hemline.functions.parsing import NULL_TOKENS
from hemline.sources.csv_feeds import (
    INTERNATIONAL_LAYOUT,
    MARKETPLACE_LAYOUT,
    CsvLayout,
)

SHIPPED = "coalesce(status IN ('Shipped', 'Shipped - Delivered to Buyer'), false)"
MONTH_START = "date_trunc('month', date)::DATE"


def date_of(text: str) -> str:
    """Build a SQL expression that parses a month-day-year string column as a date."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') "
        f"THEN try_strptime({text}, '%m-%d-%y')::DATE END"
    )


def number_of(text: str) -> str:
    """Build a SQL expression that parses a numeric string column as a double."""
    return (
        f"CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
        f"THEN try_cast(trim({text}) AS DOUBLE) END"
    )


def _order_lines_sql(feed_view: str) -> str:
    return f"""
        SELECT * EXCLUDE (order_date) REPLACE (
                   coalesce(category, 'Unknown') AS category, coalesce(size, 'Unknown') AS size,
                   if(isnan(qty), NULL, qty) AS qty, if(isnan(amount), NULL, amount) AS amount),
               {date_of("order_date")} AS date
        FROM {feed_view}"""


def _detail_sql(lines_view: str) -> str:
    return f"""
        SELECT order_id, date, sku, category, size, qty AS quantity, amount, status, fulfilment, b2b, line_id
        FROM {lines_view} WHERE {SHIPPED}"""


def _daily_sql(detail_view: str) -> str:
    return f"""
        SELECT date, category, coalesce(fsum(amount), 0) AS total_revenue,
               coalesce(fsum(quantity), 0) AS total_quantity, count(order_id) AS order_count
        FROM {detail_view} WHERE date IS NOT NULL GROUP BY ALL"""


def _parsed_invoices_sql(feed_view: str) -> str:
    return f"""
        SELECT * EXCLUDE (invoice_date) REPLACE (
                   {number_of("pcs")} AS pcs, {number_of("rate")} AS rate, {number_of("gross_amt")} AS gross_amt),
               {date_of("invoice_date")} AS date
        FROM {feed_view}"""


def _valid_invoices_sql(parsed_view: str) -> str:
    return f"SELECT * FROM {parsed_view} WHERE date IS NOT NULL AND pcs + rate + gross_amt IS NOT NULL"


def _deduplicated_invoices_sql(valid_view: str) -> str:
    return f"""
        SELECT date, customer, sku, pcs AS quantity, gross_amt AS revenue, rate, line_id FROM {valid_view}
        QUALIFY row_number() OVER (PARTITION BY date, customer, sku ORDER BY line_id) = 1"""


def _records(export_table: str, layout: CsvLayout) -> str:
    null_tokens_sql = ", ".join(f"'{token}'" for token in ("", *NULL_TOKENS))
    columns_sql = ", ".join(
        f"CASE WHEN fields[{index}] NOT IN ({null_tokens_sql}) THEN fields[{index}] END AS {name}"
        for index, name in enumerate(layout.columns.values(), 1)
    )
    return f"""
        SELECT line_id, csv_line, len(fields) AS field_count, {columns_sql}
        FROM (SELECT *, list_transform(
                         regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                         lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
              FROM {export_table} WHERE regexp_matches(csv_line, '\\S'))"""


# Listed in dependency order: each view may only reference views defined before it.
_VIEWS = {
    "all_lines": _order_lines_sql("marketplace_feed"),
    "detail": _detail_sql("all_lines"),
    "daily": _daily_sql("detail"),
    "priced": "SELECT * FROM detail WHERE quantity > 0 AND amount > 0",
    "featured": """
        SELECT *, (isodow(date) - 1)::INT AS day_of_week, day(date)::INT AS day_of_month, month(date)::INT AS month,
               coalesce(isodow(date) > 5, false)::INT AS is_weekend,
               coalesce(list_position(['kurta', 'Set', 'Western Dress', 'Top', 'Blouse'], category), 0)
                   AS category_encoded,
               coalesce(list_position(['S', 'M', 'L', 'XL', 'XXL', '3XL', 'Free'], size), 0) AS size_encoded,
               b2b::INT AS b2b_encoded, coalesce(fulfilment = 'Amazon', false)::INT AS fulfilment_encoded,
               favg(amount) OVER (PARTITION BY category) AS category_target_enc
        FROM priced""",
    "complete": "SELECT * FROM featured WHERE date IS NOT NULL AND b2b IS NOT NULL",
    "update_lines": _order_lines_sql("marketplace_updates"),
    "newest_updates": """
        SELECT * FROM update_lines WHERE order_id IS NOT NULL AND sku IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id, sku ORDER BY line_id DESC) = 1""",
    "corrected": f"""
        SELECT * FROM detail ANTI JOIN newest_updates USING (order_id, sku)
        UNION ALL BY NAME {_detail_sql("newest_updates")}""",
    "corrected_days": _daily_sql("corrected"),
    "parsed_invoices": _parsed_invoices_sql("international_feed"),
    "invoices": _valid_invoices_sql("parsed_invoices"),
    "first_invoices": _deduplicated_invoices_sql("invoices"),
    "order_records": _records("marketplace_csv", MARKETPLACE_LAYOUT),
    "typed_order_records": """
        SELECT * EXCLUDE (csv_line, field_count) REPLACE (
                   trim(qty)::DOUBLE AS qty, trim(amount)::DOUBLE AS amount,
                   CASE lower(b2b) WHEN 'true' THEN true WHEN 'false' THEN false END AS b2b)
        FROM order_records""",
    "exported_lines": _order_lines_sql("typed_order_records"),
    "exported_detail": _detail_sql("exported_lines"),
    "exported_daily": _daily_sql("exported_detail"),
    "invoice_records": _records("international_csv", INTERNATIONAL_LAYOUT),
    "parsed_invoice_records": _parsed_invoices_sql("invoice_records"),
    "exported_invoices": f"{_valid_invoices_sql('parsed_invoice_records')} AND field_count <= 9",
    "first_exported_invoices": _deduplicated_invoices_sql("exported_invoices"),
    "order_items": "SELECT DISTINCT order_id, sku FROM detail WHERE order_id IS NOT NULL AND sku IS NOT NULL",
    "sku_orders": "SELECT sku, count(*) AS orders FROM order_items GROUP BY sku",
    "sku_pairs": """
        SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together, x.orders AS orders_a, y.orders AS orders_b
        FROM order_items a JOIN order_items b ON a.order_id = b.order_id AND a.sku < b.sku
        JOIN sku_orders x ON x.sku = a.sku JOIN sku_orders y ON y.sku = b.sku
        GROUP BY ALL HAVING count(*) >= 2""",
}


def with_views(statement: str) -> str:
    """Prepend CTEs for the views that ``statement`` depends on, directly or transitively."""
    ctes, combined_sql = [], statement
    for name, view_sql in reversed(_VIEWS.items()):
        if re.search(rf"\b(FROM|JOIN) {name}\b", combined_sql):
            ctes.insert(0, f"{name} AS ({view_sql})")
            combined_sql += f"\n{view_sql}"
    return f"WITH {', '.join(ctes)}\nSELECT * FROM ({statement})"
