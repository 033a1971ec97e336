"""Event classification rules as native column expressions.

Each rule is a ``when`` chain, so it runs inside whole-stage code generation
and can be evaluated on the event row before the candidate array is
exploded.  A NULL input fails every test that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names that count as a profile click when the event type is 'click'.
# Compared with the lower-cased event name, so the camel-case scholar link
# can never match; that is the product's rule and is kept.
CLICK_EVENTS = [
    "more_tags", "more_highlight", "more_experience", "more_social", "more_email", "more_education",
    "expand_experience", "expand_publication", "expand_highlight", "expand_education",
    "expand_skills", "expand_certification",
    "external_link_linkedin", "external_link_googleScholar", "external_link_website",
    "view_all_experience", "reveal_contact_info", "contact_info", "candidate_name", "reject",
]

# Bulk-move labels that are taken over verbatim as the action.
BULK_MOVE_ACTIONS = ["contacted", "replied", "reject"]

GOOD_FIT_ACTIONS = ["good_fit", "bulk_move_good_fit"]


def action(inner_text: Column | str = "inner_text", event_name: Column | str = "event_name",
           event_type: Column | str = "type", click_events: list[str] | None = None) -> Column:
    """The activity action of an event; first matching rule wins, else NULL."""
    text = F.lower(F.col(inner_text) if isinstance(inner_text, str) else inner_text)
    name = F.lower(F.col(event_name) if isinstance(event_name, str) else event_name)
    kind = F.lower(F.col(event_type) if isinstance(event_type, str) else event_type)
    clicks = CLICK_EVENTS if click_events is None else click_events
    is_bulk = name == F.lit("bulk_move")
    return (
        F.when(text.contains("good-fit") | text.contains("good_fit"),
               F.when(is_bulk, F.lit("bulk_move_good_fit")).otherwise(F.lit("good_fit")))
        .when(text.contains("not-a-fit") | text.contains("not_a_fit"),
              F.when(is_bulk, F.lit("bulk_move_not_a_fit")).otherwise(F.lit("not_a_fit")))
        .when((kind == F.lit("click")) & name.isin(clicks), F.concat(F.lit("click_"), name))
        .when(is_bulk & text.isin(BULK_MOVE_ACTIONS), text)
        .when(kind == F.lit("impression"), F.lit("impression"))
    )


def action_page(module: Column | str = "module", event_name: Column | str = "event_name") -> Column:
    """The UI surface of an event, from the raw (case-sensitive) module name."""
    m = F.col(module) if isinstance(module, str) else module
    name = F.col(event_name) if isinstance(event_name, str) else event_name
    return (
        F.when(m.endswith("candidate-card") | m.endswith("candidate-list"), F.lit("candidate_list"))
        .when(m.endswith("talent_profile") | m.endswith("talent-profile"), F.lit("talent_profile"))
        .when(name == F.lit("bulk_move"), F.lit("candidate_list"))
    )


def page_category(url: Column | str = "url") -> Column:
    """The page kind of a URL path: 'project', 'search_result' or NULL."""
    u = F.col(url) if isinstance(url, str) else url
    return (
        F.when(u.endswith("candidates") & ~u.startswith("project-list"), F.lit("project"))
        .when(u.endswith("search-result"), F.lit("search_result"))
    )


# URL shapes that carry a project id; group 1 drops the first character of
# the path segment, as the product always has.
PROJECT_URL_PATTERNS = [
    r"(?s)sourcing_new/.(.*?)/search-result",
    r"(?s)project-list/.(.*?)/search-result",
]


def project_id(payload_project_id: Column | str = "payload.project.project_id",
               url: Column | str = "url") -> Column:
    """The payload's project id when not NULL (even ''), else one parsed from the URL."""
    pid = F.col(payload_project_id) if isinstance(payload_project_id, str) else payload_project_id
    u = F.col(url) if isinstance(url, str) else url
    from_url = [F.when(u.rlike(p), F.regexp_extract(u, p, 1)) for p in PROJECT_URL_PATTERNS]
    return F.coalesce(pid, *from_url)


def is_good_fit(action_col: Column | str = "action") -> Column:
    a = F.col(action_col) if isinstance(action_col, str) else action_col
    return a.isin(GOOD_FIT_ACTIONS)


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v + "'" for v in values)


# The classification rules as DuckDB expressions, used by the tests.
ACTION_SQL = f"""CASE
  WHEN contains(lower(inner_text), 'good-fit') OR contains(lower(inner_text), 'good_fit')
    THEN CASE WHEN lower(event_name) = 'bulk_move' THEN 'bulk_move_good_fit' ELSE 'good_fit' END
  WHEN contains(lower(inner_text), 'not-a-fit') OR contains(lower(inner_text), 'not_a_fit')
    THEN CASE WHEN lower(event_name) = 'bulk_move' THEN 'bulk_move_not_a_fit' ELSE 'not_a_fit' END
  WHEN lower(type) = 'click' AND lower(event_name) IN ({_sql_list(CLICK_EVENTS)})
    THEN 'click_' || lower(event_name)
  WHEN lower(event_name) = 'bulk_move' AND lower(inner_text) IN ({_sql_list(BULK_MOVE_ACTIONS)})
    THEN lower(inner_text)
  WHEN lower(type) = 'impression' THEN 'impression'
END"""

ACTION_PAGE_SQL = """CASE
  WHEN suffix(module, 'candidate-card') OR suffix(module, 'candidate-list') THEN 'candidate_list'
  WHEN suffix(module, 'talent_profile') OR suffix(module, 'talent-profile') THEN 'talent_profile'
  WHEN event_name = 'bulk_move' THEN 'candidate_list'
END"""

PAGE_CATEGORY_SQL = """CASE
  WHEN suffix(url, 'candidates') AND NOT starts_with(url, 'project-list') THEN 'project'
  WHEN suffix(url, 'search-result') THEN 'search_result'
END"""

PROJECT_ID_SQL = "COALESCE(payload.project.project_id, " + ", ".join(
    f"CASE WHEN regexp_matches(url, '{p}') THEN regexp_extract(url, '{p}', 1) END"
    for p in PROJECT_URL_PATTERNS) + ")"
