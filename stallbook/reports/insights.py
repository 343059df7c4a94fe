"""Generate five executive insights, one per digest question.

Insights use fixed text templates filled with metrics from the digest, so the report is deterministic.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.rows import create_literal_df
from stallbook.reports.board import QUESTIONS, DigestQuestion

INSIGHTS_TABLE = "gold.executive_insights"
REPORT_FILE = "reports/executive_insights.md"


@dataclass(frozen=True)
class Insight:
    title: str
    finding: str
    action: str
    # Top-ranked digest rows for the question, each with its entity, detail and metrics.
    evidence: Sequence[dict] = ()


def generate_insights(digest: DataFrame) -> list[Insight]:
    """Generate one insight per question. The digest has at most 130 rows, so it is safe to collect to the driver."""
    ranked = {number: defaultdict(dict) for number in QUESTIONS}
    for row in digest.collect():
        ranked[row.question][row.row_rank] |= {
            "entity": row.entity,
            "detail": row.detail,
            row.metric: row.metric_value,
        }
    rows_by_question = [
        [rows[rank] for rank in sorted(rows)] for rows in ranked.values()
    ]
    builders = (
        _revenue_drop_insight,
        _customer_distribution_insight,
        _slow_seller_insight,
        _category_concentration_insight,
        _slow_state_insight,
    )
    return [
        replace(builder(rows), evidence=rows)
        for builder, rows in zip(builders, rows_by_question)
    ]


def to_dataframe(spark: SparkSession, insights: list[Insight]) -> DataFrame:
    """Convert the insights to a DataFrame keyed by digest question number."""
    rows = [
        {
            "question": number,
            "title": insight.title,
            "finding": insight.finding,
            "action": insight.action,
        }
        for number, insight in zip(QUESTIONS, insights)
    ]
    return create_literal_df(
        spark, rows, "question int, title string, finding string, action string"
    )


def to_markdown(insights: list[Insight]) -> str:
    """Render the insights and their supporting metrics as a Markdown report."""
    sections = [
        f"## Insight {number}: {insight.title}\n\n"
        f"**Finding:** {_escape_markdown(insight.finding)}\n\n"
        f"**Action:** {_escape_markdown(insight.action)}\n"
        f"{_render_evidence_table(question, insight.evidence)}"
        for (number, question), insight in zip(QUESTIONS.items(), insights)
    ]
    return "\n".join(["# Executive insights\n", *sections])


def _render_evidence_table(question: DigestQuestion, rows: Sequence[dict]) -> str:
    if not rows:
        return ""
    labels = {
        key: name
        for key, name in (("entity", question.entity), ("detail", question.detail))
        if name
    }
    lines = [
        [name.replace("_", " ") for name in (*labels.values(), *question.metrics)],
        ["---"] * len(labels) + ["---:"] * len(question.metrics),
    ]
    for row in rows:
        metric_cells = [
            "" if row[name] is None else f"{row[name]:,.2f}".removesuffix(".00")
            for name in question.metrics
        ]
        lines.append(
            [
                *[_escape_markdown(row[key]) or "(unknown)" for key in labels],
                *metric_cells,
            ]
        )
    return "\n" + "".join(f"| {' | '.join(cells)} |\n" for cells in lines)


def _revenue_drop_insight(drops: list[dict]) -> Insight:
    if not drops:
        return Insight(
            "No falling categories",
            "No category earned less than the month before.",
            "Keep watching.",
        )
    largest_drop = drops[0]
    finding = (
        f"The largest drop was in {_format_category(largest_drop)} in {largest_drop['detail'] or 'an unknown month'}, from "
        f"{largest_drop['prev_month_revenue']:,.2f} to {largest_drop['monthly_revenue']:,.2f}. The {len(drops)} largest drops "
        f"add up to {-sum(drop['revenue_change'] for drop in drops):,.2f}."
    )
    month, drop_count = Counter(drop["detail"] for drop in drops).most_common(1)[0]
    if drop_count > 1 and drop_count * 2 >= len(drops):
        return Insight(
            "Revenue drops cluster in one month",
            f"{finding} {drop_count} of them fell in {month}, which points to the calendar or to incomplete data.",
            f"Check that {month} is fully loaded, then plan campaigns ahead of that month next year.",
        )
    return Insight(
        "Revenue drops in single categories",
        finding,
        f"Review price, stock and sellers in {_format_category(largest_drop)}, and compare the drop with the year before.",
    )


def _customer_distribution_insight(states: list[dict]) -> Insight:
    if not states:
        return Insight(
            "No customers yet",
            "No order has been delivered.",
            "Check that the orders were loaded.",
        )
    largest = states[0]
    highest_spending = max(states, key=lambda state: state["avg_spent_per_customer"])
    share = largest["total_customers"] / sum(
        state["total_customers"] for state in states
    )
    finding = (
        f"The most customers are in {_state(largest)}: {largest['total_customers']:,.0f}, or {share:.0%} of those in "
        f"the {len(states)} largest states. They spend {largest['avg_spent_per_customer']:,.2f} each."
    )
    if highest_spending is largest:
        return Insight(
            "The largest market also spends most",
            f"{finding} None of the other large states spends more.",
            f"Protect service levels in {_state(largest)} and try its offers in the next largest states.",
        )
    return Insight(
        "The largest market is not the most valuable",
        f"{finding} Customers in {_state(highest_spending)} spend {highest_spending['avg_spent_per_customer']:,.2f}.",
        f"Offer upgrades and bundles in {_state(largest)}, and win more customers in {_state(highest_spending)}.",
    )


def _slow_seller_insight(sellers: list[dict]) -> Insight:
    if not sellers:
        return Insight(
            "Large sellers deliver in time",
            "No large seller is slower than average.",
            "Keep watching.",
        )
    days = [seller["avg_delivery_days"] for seller in sellers]
    top_seller = sellers[0]["entity"] or "the items without a seller"
    return Insight(
        "High revenue rides on slow sellers",
        f"The {len(sellers)} largest sellers that are slower than average earn "
        f"{sum(seller['total_revenue'] for seller in sellers):,.2f} and take {min(days):.1f} to {max(days):.1f} days.",
        f"Agree delivery targets with them, starting with {top_seller} ({sellers[0]['total_revenue']:,.2f} in revenue).",
    )


def _category_concentration_insight(categories: list[dict]) -> Insight:
    if not categories or categories[0]["revenue_pct"] is None:
        return Insight(
            "No revenue yet",
            "The categories add up to no revenue.",
            "Check that the items were loaded.",
        )
    share = sum(category["revenue_pct"] for category in categories)
    finding = (
        f"The {len(categories)} largest categories bring {share:.1f}% of all revenue, led by "
        f"{_format_category(categories[0])} with {categories[0]['revenue_pct']:.1f}%."
    )
    if share >= 50:
        return Insight(
            "Revenue depends on a few categories",
            finding,
            f"Secure supply in {_format_category(categories[0])} and recruit sellers for the smaller categories.",
        )
    return Insight(
        "Revenue is spread widely",
        finding,
        "Keep the range broad and invest in the leaders.",
    )


def _slow_state_insight(states: list[dict]) -> Insight:
    if not states:
        return Insight(
            "No deliveries yet",
            "No order has been delivered.",
            "Check that the orders were loaded.",
        )
    slowest = states[0]
    fastest_days = states[-1]["avg_delivery_days"]
    max_total_delay_state = max(
        states,
        key=lambda state: state["total_orders"]
        * (state["avg_delivery_days"] - fastest_days),
    )
    finding = (
        f"Sellers in {_state(slowest)} are slowest, with {slowest['avg_delivery_days']:.1f} days on "
        f"{slowest['total_orders']:,.0f} orders."
    )
    if max_total_delay_state is not slowest:
        finding += (
            f" Among the {len(states)} slowest states, {_state(max_total_delay_state)} costs customers the most waiting: "
            f"{max_total_delay_state['avg_delivery_days']:.1f} days on {max_total_delay_state['total_orders']:,.0f} orders."
        )
    return Insight(
        "Delivery time depends on where sellers are",
        finding,
        f"Add carriers or a regional warehouse in {_state(max_total_delay_state)}, where a faster route saves the most days.",
    )


def _format_category(row: dict) -> str:
    return row["entity"].replace("_", " ") or "the products without a category"


def _state(row: dict) -> str:
    return row["entity"] or "an unknown state"


def _escape_markdown(text: str) -> str:
    """Collapse whitespace and escape special characters so that data values don't render as Markdown."""
    return re.sub(r"([\\`*_<>\[\]#|])", r"\\\1", " ".join(text.split()))
