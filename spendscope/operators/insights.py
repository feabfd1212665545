"""Display formatting for the review's key insights and campaign KPI tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendscope.operators.labels import create_small_dataframe
from spendscope.schemas import INT, TEXT, struct

# Maps each label to its metric name and format string, in display order.
INSIGHTS = {
    "Portfolio Size": ("customer_count", "{:,} active customers"),
    "Total Portfolio Spend": ("spend_in_millions", "${:.1f}M"),
    "Average Customer Value": ("avg_customer_value", "${:.0f}"),
    "Top Segment by Spend": ("top_segment", "{}"),
    "Top Geographic Region": ("top_region", "{}"),
    "Top Category by Volume": ("top_category", "{}"),
    "High Value Customers (Q4)": ("q4_spend_share", "{:.1f}% of total spend"),
    "Average Credit Utilization": ("avg_credit_utilization", "{:.1f}%"),
    "Average Response Rate": ("avg_response_rate", "{:.1f}%"),
    "Average Conversion Rate": ("avg_conversion_rate", "{:.1f}%"),
    "Average ROI": ("avg_roi", "{:.1f}%"),
}


def format_insights(insights: DataFrame, campaign_kpis: DataFrame) -> DataFrame:
    """Format two single-row reports as numbered :data:`INSIGHTS`. Null metrics get null text."""
    metrics = insights.first().asDict() | campaign_kpis.first().asDict()
    metrics["spend_in_millions"] = float(metrics["total_spend"]) / 1e6
    rows = [
        {
            "position": position,
            "label": label,
            "display_text": (
                None if metrics[name] is None else template.format(metrics[name])
            ),
        }
        for position, (label, (name, template)) in enumerate(INSIGHTS.items(), 1)
    ]
    schema = struct(position=INT, label=TEXT, display_text=TEXT)
    return create_small_dataframe(insights.sparkSession, rows, schema)
