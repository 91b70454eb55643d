"""Declarative definitions of each provider's feed format.

A feed consists of a schema, a mapping from its fields to the common fields, and a few options.
Mappings are Spark SQL expressions that refer to the parsed item by the feed's name. Processing
shared by all feeds is in ``operators.ingest``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

# The fields that a mapping can define, each with its default expression.
DEFAULT_FIELD_EXPRS = {
    # Items are deduplicated by feed_key within a run; items with a null key are rejected.
    "feed_key": "string(item_id)",
    "source_id": "string(null)",
    "title": "string(null)",
    "organization": "string(null)",
    "description": "string(null)",
    "place": "string(null)",
    "areas": "cast(null as array<string>)",
    "pay": "string(null)",
    "posted": "string(null)",
    "closing": "string(null)",
    "organization_type": "string(null)",
    "location_city": "string(null)",
    "location_state": "string(null)",
    "location_country": "'US'",
    "is_remote": "false",
    "employment_type": "string(null)",
    "salary_min": "double(null)",
    "salary_max": "double(null)",
    "salary_basis": "string(null)",
    "pay_grade": "string(null)",
    "schedule": "string(null)",
    "job_category": "string(null)",
    "hiring_path": "cast(null as array<string>)",
    "categories": "cast(null as array<string>)",
    "application_url": "string(null)",
    "raw_data": "payload",
}

MAX_DESCRIPTION_LENGTH = 2000


@dataclass(frozen=True)
class Feed:
    """Parsing configuration for one provider's items."""

    name: str
    schema: str
    fields: Mapping[str, str]
    items_at: str | None = None
    """Path to the item array in a JSON response; None for an RSS feed."""
    total_at: str = "count"
    """Path to the search's total result count in a JSON response, if reported."""
    screened: bool = False
    """Whether to keep only items with an indicator of public-sector work."""
    typed_on: Sequence[str] = ("organization", "title", "description")
    """Text fields used to infer the employer type."""
    remote_in: Sequence[str] = ()
    """Text fields in which the word 'remote' indicates remote work."""
    markup_in: Sequence[str] = ("description",)
    """Text fields to strip markup tags from."""
    intern_by_title: bool = False
    """Whether to classify an item with no employment type as an internship if its title contains 'intern'."""
    employer_in_title: bool = False
    """Whether titles have the form 'Role | Employer'."""
    short_description: bool = False
    """Whether to truncate the stored description to ``MAX_DESCRIPTION_LENGTH``. Rules still use the full text."""
    describes_qualifications: bool = False
    """Whether the description also populates the qualifications."""
    namespaced: Mapping[str, str] = field(default_factory=dict)
    """XML namespace of each RSS element declared as ``_<element>`` in the schema."""
    converted: Mapping[str, str] = field(default_factory=dict)
    """Paths of string fields parsed as a 'date', a 'number' or free-form 'pay', where parsing can fail."""
    shapes: Mapping[str, str] = field(default_factory=dict)
    """Alternate types of fields that the schema reads as text but that can hold structured data."""

    @property
    def is_rss(self) -> bool:
        return self.items_at is None


_POSITION = "usajobs.MatchedObjectDescriptor"
_DETAILS = f"{_POSITION}.UserArea.Details"
_REMUNERATION = f"get({_POSITION}.PositionRemuneration, 0)"
_SCHEDULE = f"get({_DETAILS}.PositionSchedule, 0)"
_SCHEDULE_NAME = f"lower(if(startswith({_SCHEDULE}, '{{'), get_json_object({_SCHEDULE}, '$.Name'), {_SCHEDULE}))"


def _parse_amount_sql(expr: str) -> str:
    """Build SQL that parses a string as a double, or null if zero or non-numeric. A plain cast would accept '5d'."""
    return f"nullif(try_cast(if({expr} rlike '[^-+.0-9eE\\\\s]', null, {expr}) as double), 0)"


# Fields that are strings in some items and arrays or objects in others are declared as
# strings, which preserves their raw JSON for later parsing.
USAJOBS = Feed(
    name="usajobs",
    items_at="SearchResult.SearchResultItems",
    total_at="SearchResult.SearchResultCountAll",
    schema="""MatchedObjectDescriptor struct<
        PositionID string, PositionTitle string, OrganizationName string, QualificationSummary string,
        PositionRemuneration array<struct<MinimumRange string, MaximumRange string, Description string>>,
        PositionLocation array<struct<CityName string, CountrySubDivisionCode string>>,
        ApplyURI array<string>, PublicationStartDate string, ApplicationCloseDate string,
        UserArea struct<Details struct<
            LowGrade string, HiringPath string, PositionSchedule array<string>,
            TeleworkEligible string, PositionOfferingType string>>>""",
    fields={
        "feed_key": f"if({_POSITION}.PositionID != '', string(item_id), null)",
        "source_id": f"{_POSITION}.PositionID",
        "title": f"{_POSITION}.PositionTitle",
        "organization": f"{_POSITION}.OrganizationName",
        "description": f"{_POSITION}.QualificationSummary",
        "posted": f"{_POSITION}.PublicationStartDate",
        "closing": f"{_POSITION}.ApplicationCloseDate",
        "organization_type": "'federal'",
        "location_city": f"get({_POSITION}.PositionLocation, 0).CityName",
        "location_state": f"get({_POSITION}.PositionLocation, 0).CountrySubDivisionCode",
        "is_remote": f"lower({_DETAILS}.TeleworkEligible) in ('true', 'yes', '1')",
        "employment_type": f"""case when contains({_SCHEDULE_NAME}, 'part') then 'part_time'
                                    when contains({_SCHEDULE_NAME}, 'intern') then 'internship' end""",
        "salary_min": _parse_amount_sql(f"{_REMUNERATION}.MinimumRange"),
        "salary_max": _parse_amount_sql(f"{_REMUNERATION}.MaximumRange"),
        "salary_basis": f"coalesce({_REMUNERATION}.Description, 'Per Year')",
        "pay_grade": f"'GS-' || nullif({_DETAILS}.LowGrade, '')",
        "schedule": f"""coalesce(if(startswith({_DETAILS}.PositionOfferingType, '['),
                                    get_json_object({_DETAILS}.PositionOfferingType, '$[0].Name'),
                                    {_DETAILS}.PositionOfferingType), '')""",
        "hiring_path": f"""if({_DETAILS}.HiringPath not in ('', '[]'),
                              coalesce(from_json({_DETAILS}.HiringPath, 'array<string>'),
                                       array({_DETAILS}.HiringPath)), null)""",
        "application_url": f"coalesce(get({_POSITION}.ApplyURI, 0), '')",
    },
    describes_qualifications=True,
    converted={
        "MatchedObjectDescriptor.PublicationStartDate": "date",
        "MatchedObjectDescriptor.ApplicationCloseDate": "date",
        "MatchedObjectDescriptor.PositionRemuneration[0].MinimumRange": "number",
        "MatchedObjectDescriptor.PositionRemuneration[0].MaximumRange": "number",
    },
    shapes=dict.fromkeys(
        ("PositionSchedule", "PositionOfferingType"), "array<struct<Name string>>"
    ),
)

JOOBLE = Feed(
    name="jooble",
    items_at="jobs",
    schema="""id string, link string, title string, company string, location string, salary string,
        snippet string, type string, updated string""",
    fields={
        "feed_key": "nullif(jooble.link, '')",
        "source_id": "coalesce(nullif(jooble.id, ''), md5(jooble.link))",
        "title": "jooble.title",
        "organization": "jooble.company",
        "description": "jooble.snippet",
        "place": "jooble.location",
        "pay": "jooble.salary",
        "posted": "jooble.updated",
        "employment_type": "jooble.type",
        "application_url": "jooble.link",
    },
    screened=True,
    remote_in=("title", "place"),
    converted={"updated": "date", "salary": "pay"},
)

ADZUNA = Feed(
    name="adzuna",
    items_at="results",
    schema="""id string, title string, description string, company struct<display_name string>,
        location struct<display_name string, area array<string>>, category struct<label string>,
        salary_min double, salary_max double, contract_time string, contract_type string,
        redirect_url string, created string""",
    fields={
        "feed_key": "nullif(adzuna.id, '')",
        "source_id": "adzuna.id",
        "title": "adzuna.title",
        "organization": "adzuna.company.display_name",
        "description": "adzuna.description",
        "place": "adzuna.location.display_name",
        "areas": "adzuna.location.area",
        "posted": "adzuna.created",
        "employment_type": "if(adzuna.contract_time = 'part_time', 'part_time', null)",
        "salary_min": "adzuna.salary_min",
        "salary_max": "adzuna.salary_max",
        "salary_basis": "'annual'",
        "schedule": "nullif(adzuna.contract_type, '')",
        "job_category": "coalesce(adzuna.category.label, '')",
        "application_url": "coalesce(adzuna.redirect_url, '')",
    },
    remote_in=("title", "place"),
    markup_in=("title", "description"),
    intern_by_title=True,
    converted={"created": "date"},
)

GOOGLE_JOBS = Feed(
    name="google_jobs",
    items_at="jobs_results",
    schema="""title string, company_name string, location string, description string,
        detected_extensions struct<
            schedule_type string, work_from_home boolean, salary_min double, salary_max double>""",
    fields={
        "feed_key": "concat_ws('', google_jobs.title, google_jobs.company_name)",
        "source_id": "md5(concat_ws('', google_jobs.title, google_jobs.company_name, google_jobs.location))",
        "title": "google_jobs.title",
        "organization": "google_jobs.company_name",
        "description": "google_jobs.description",
        "place": "google_jobs.location",
        "is_remote": "google_jobs.detected_extensions.work_from_home",
        "employment_type": "if(google_jobs.detected_extensions.schedule_type ilike '%part%', 'part_time', null)",
        "salary_min": "google_jobs.detected_extensions.salary_min",
        "salary_max": "google_jobs.detected_extensions.salary_max",
        "salary_basis": "if(google_jobs.detected_extensions.salary_min != 0, 'annual', null)",
    },
    markup_in=(),
    intern_by_title=True,
    short_description=True,
)

FINDWORK = Feed(
    name="findwork",
    items_at="results",
    schema="""id string, role string, company_name string, location string, text string,
        country_iso string, remote boolean, employment_type string, url string, date_posted string""",
    fields={
        "feed_key": """if(upper(coalesce(findwork.country_iso, '')) in ('US', 'UNITED STATES', ''),
                          nullif(findwork.id, ''), null)""",
        "source_id": "'findwork_' || findwork.id",
        "title": "findwork.role",
        "organization": "findwork.company_name",
        "description": "findwork.text",
        "place": "findwork.location",
        "posted": "findwork.date_posted",
        "location_country": "coalesce(findwork.country_iso, 'US')",
        "is_remote": "findwork.remote",
        "employment_type": "translate(lower(findwork.employment_type), '- ', '__')",
        "application_url": "coalesce(findwork.url, '')",
    },
    short_description=True,
    converted={"date_posted": "date"},
)

# RSS elements are declared as arrays so that the first occurrence of a repeated element is used.
_RSS_ITEM_SCHEMA = "title array<string>, link array<string>, description array<string>, pubDate array<string>"

JOBICY = Feed(
    name="jobicy",
    schema=f"{_RSS_ITEM_SCHEMA}, category array<string>",
    fields={
        "source_id": "'jobicy_' || md5(coalesce(get(jobicy.link, 0), ''))",
        "title": "get(jobicy.title, 0)",
        "description": "get(jobicy.description, 0)",
        "posted": "get(jobicy.pubDate, 0)",
        "is_remote": "true",
        "categories": "coalesce(array_remove(jobicy.category, ''), array())",
        "application_url": "coalesce(get(jobicy.link, 0), '')",
        "raw_data": """to_json(named_struct(
            'title', get(jobicy.title, 0), 'link', get(jobicy.link, 0), 'categories', jobicy.category))""",
    },
    screened=True,
    typed_on=("title", "description"),
    short_description=True,
    converted={"pubDate": "date"},
)

IDEALIST = Feed(
    name="idealist",
    schema=f"{_RSS_ITEM_SCHEMA}, _location array<string>, `job:location` array<string>",
    namespaced={"location": "http://feeds.example/ns/"},
    fields={
        "feed_key": "nullif(get(idealist.link, 0), '')",
        "source_id": "'idealist_' || md5(get(idealist.link, 0))",
        "title": "get(idealist.title, 0)",
        "description": "get(idealist.description, 0)",
        # An item extracted from its document may lack the namespace declaration for its usual prefix.
        "place": "coalesce(get(idealist._location, 0), get(idealist.`job:location`, 0))",
        "posted": "get(idealist.pubDate, 0)",
        "application_url": "get(idealist.link, 0)",
        "raw_data": "to_json(named_struct('title', get(idealist.title, 0), 'link', get(idealist.link, 0)))",
    },
    screened=True,
    remote_in=("title", "description"),
    intern_by_title=True,
    employer_in_title=True,
    short_description=True,
    converted={"pubDate": "date"},
)

CAREERJET = Feed(
    name="careerjet",
    items_at="jobs",
    schema="""url string, title string, company string, locations string, description string,
        salary string, date string""",
    fields={
        "feed_key": "nullif(careerjet.url, '')",
        "source_id": "md5(careerjet.url)",
        "title": "careerjet.title",
        "organization": "careerjet.company",
        "description": "careerjet.description",
        "place": "careerjet.locations",
        "posted": "careerjet.date",
        "application_url": "careerjet.url",
    },
    typed_on=("organization", "title"),
    remote_in=("title",),
    converted={"date": "date", "salary": "pay"},
)

# Careerjet variant that also maps pay, detects remote work from the location and infers employer type from the description.
CAREERJET_FULL = replace(
    CAREERJET,
    fields={**CAREERJET.fields, "pay": "careerjet.salary"},
    typed_on=("organization", "title", "description"),
    remote_in=("title", "place"),
)

DAILY_FEEDS = (USAJOBS, JOOBLE, ADZUNA, GOOGLE_JOBS, FINDWORK, JOBICY, IDEALIST)
ALL_FEEDS = (*DAILY_FEEDS, CAREERJET)
LEGACY_FEEDS = (
    USAJOBS,
    replace(JOOBLE, screened=False),
    ADZUNA,
    GOOGLE_JOBS,
    CAREERJET_FULL,
)


def get_feed_by_name(name: str, feeds: Sequence[Feed] = ALL_FEEDS) -> Feed:
    """Return the feed with the given name, or raise ``ValueError`` if it is unknown."""
    for feed in feeds:
        if feed.name == name:
            return feed
    raise ValueError(
        f"unknown feed {name!r}; choose from {', '.join(feed.name for feed in feeds)}"
    )
