"""Code hosting: issues, pull requests, commits, reviews and related lookup tables.

Pages are requested per ``owner/repository``, and both values are added to every row.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from sluiceway.functions.grid import TimeGrid
from sluiceway.functions.sql import let
from sluiceway.operators.conform import MappingRules
from sluiceway.operators.reshape import aggregate, explode_range, union_all
from sluiceway.plans.readers import from_scope, make_parent_join
from sluiceway.plans.service import Service
from sluiceway.plans.sync import Sync
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.sources.landing import Landing
from sluiceway.sources.pages import BODY, Envelope
from sluiceway.tables import Table

_ACCOUNT = "login string, id bigint, node_id string, type string, site_admin boolean"
_USER = f"struct<{_ACCOUNT}>"
_PERMISSIONS = "struct<admin boolean, push boolean, pull boolean>"
_REPOSITORY = "repository_owner string, repository_name string"

# URL fields of a repository record.
_REPOSITORY_LINKS = """archive_url string, assignees_url string, blobs_url string, branches_url string,
    collaborators_url string, comments_url string, commits_url string, compare_url string, contents_url string,
    contributors_url string, deployments_url string, downloads_url string, events_url string, forks_url string,
    git_commits_url string, git_refs_url string, git_tags_url string, git_url string, issue_comment_url string,
    issue_events_url string, issues_url string, keys_url string, labels_url string, languages_url string,
    merges_url string, milestones_url string, notifications_url string, pulls_url string, releases_url string,
    ssh_url string, stargazers_url string, statuses_url string, subscribers_url string, subscription_url string,
    tags_url string, teams_url string, trees_url string, clone_url string, mirror_url string, hooks_url string,
    svn_url string"""

_RULES = MappingRules(
    {
        "repository_owner": from_scope(0),
        "repository_name": from_scope(1),
        "repository": from_scope(),
        "organization_login": from_scope(0),
        "commit_message": "commit.message",
        **{
            f"commit_{role}_{field}": f"commit.{role}.{field}"
            for role in ("author", "committer")
            for field in ("name", "email", "date")
        },
    }
)


def _table(
    name: str, columns: str, keys: tuple[str, ...] = ("id",), **options
) -> SourceTable:
    return SourceTable(name, columns, keys, rules=_RULES, **options)


# Table definitions, with schemas matching the API response fields.
SERVICE = Service(
    "code",
    Envelope(
        lists={
            "repositories": BODY.as_list(),
            "users": BODY.as_list(),
            "organizations": BODY.as_list(),
        }
    ),
    [
        _table(
            "issues",
            f"""id bigint, node_id string, number bigint, {_REPOSITORY}, title string, body string, state string,
            locked boolean, comments bigint, created_at timestamp, updated_at timestamp, closed_at timestamp,
            author_association string, url string, html_url string, labels_url string, comments_url string,
            events_url string, timeline_url string, state_reason string, user {_USER}, assignee {_USER},
            assignees array<{_USER}>,
            labels array<struct<id bigint, node_id string, name string, color string, description string,
                default boolean>>,
            milestone struct<id bigint, number bigint, title string, description string, state string,
                created_at string, updated_at string, due_on string>,
            pull_request map<string, string>, reactions map<string, string>""",
            cursor="updated_at",
        ),
        _table(
            "pull_requests",
            f"""id bigint, node_id string, number bigint, {_REPOSITORY}, state string, title string, body string,
            draft boolean, created_at timestamp, updated_at timestamp, closed_at timestamp, merged_at timestamp,
            merge_commit_sha string, user {_USER}, labels array<struct<name string>>, base map<string, string>,
            head map<string, string>, html_url string, url string""",
            cursor="updated_at",
            endpoint="pulls",
        ),
        _table(
            "comments",
            f"""id bigint, node_id string, {_REPOSITORY}, issue_url string, html_url string, body string,
            user {_USER}, created_at timestamp, updated_at timestamp, author_association string, number bigint,
            title string, state string, labels array<struct<name string>>, closed_at timestamp""",
            cursor="updated_at",
        ),
        _table(
            "commits",
            f"""sha string, node_id string, {_REPOSITORY}, commit_message string, commit_author_name string,
            commit_author_email string, commit_author_date timestamp, commit_committer_name string,
            commit_committer_email string, commit_committer_date timestamp, html_url string, url string,
            author {_USER}, committer {_USER}""",
            ("sha",),
            mode=Mode.APPEND,
        ),
        # One row per pull request ever listed; the parent table for reviews.
        _table(
            "listed_pulls",
            "repository string, number bigint",
            ("repository", "number"),
            mode=Mode.APPEND,
            endpoint="pulls",
        ),
        _table(
            "reviews",
            f"""id bigint, node_id string, {_REPOSITORY}, repository string, pull_number bigint, state string,
            body string, user {_USER}, commit_id string, submitted_at timestamp, html_url string""",
            mode=Mode.APPEND,
            parents={
                "listed_pulls": make_parent_join(
                    {"_scope": "concat(repository, '/', number)"},
                    {"repository": "repository", "pull_number": "number"},
                )
            },
        ),
        _table(
            "repositories",
            f"""id bigint, node_id string, {_REPOSITORY}, name string, full_name string, owner {_USER},
            private boolean, html_url string, description string, fork boolean, url string,
            {_REPOSITORY_LINKS}, homepage string, language string,
            forks_count bigint, stargazers_count bigint, watchers_count bigint, size bigint, default_branch string,
            open_issues_count bigint, is_template boolean, topics array<string>, has_issues boolean,
            has_projects boolean, has_wiki boolean, has_pages boolean, has_downloads boolean, archived boolean,
            disabled boolean, visibility string, pushed_at timestamp, created_at timestamp, updated_at timestamp,
            permissions {_PERMISSIONS}, allow_rebase_merge boolean, allow_squash_merge boolean,
            allow_merge_commit boolean,
            template_repository struct<id bigint, node_id string, name string, full_name string>,
            subscribers_count bigint, network_count bigint,
            license struct<key string, name string, spdx_id string, url string, node_id string>""",
        ),
        _table(
            "users",
            f"""{_ACCOUNT}, name string, company string, blog string, location string, email string,
            created_at timestamp, updated_at timestamp""",
        ),
        _table(
            "organizations",
            """id bigint, login string, node_id string, url string, repos_url string, events_url string,
            hooks_url string, issues_url string, members_url string, public_members_url string, avatar_url string,
            description string""",
        ),
        _table(
            "teams",
            """id bigint, node_id string, organization_login string, name string, slug string, description string,
            privacy string, permission string""",
        ),
        _table(
            "assignees",
            f"{_REPOSITORY}, {_ACCOUNT}",
            ("repository_owner", "repository_name", "id"),
        ),
        _table(
            "collaborators",
            f"{_REPOSITORY}, {_ACCOUNT}, permissions {_PERMISSIONS}",
            ("repository_owner", "repository_name", "id"),
        ),
        _table(
            "branches",
            f"""{_REPOSITORY}, name string, commit struct<sha string, url string>, protected boolean,
            protection_url string""",
            ("repository_owner", "repository_name", "name"),
        ),
    ],
)


def backfill_commits(landing: Landing, root: str | None, grid: TimeGrid) -> Sync:
    """Append deduplicated commits with a ``slice_start`` column derived from the commit date.

    The ``commit_slices`` table holds the commit count for every time slice in the range seen so far. Slices are
    loaded independently rather than sequentially, so an empty slice gets a count of 0 and does not block others.
    """
    base_table = SERVICE.table("commits")
    sources = {
        "slice_start": lambda commit, convert: let(
            convert(commit.at("commit.committer.date")), grid.start
        )
    }
    table = replace(
        base_table,
        columns=f"{base_table.columns}, slice_start timestamp",
        rules=_RULES.with_sources(sources),
    )
    sync = Sync(landing.spark, root, [table])
    slices_table = Table(landing.spark, sync.path("commit_slices"))

    def update_slice_counts(_records_df: DataFrame, label: str) -> None:
        counts_df = (
            sync.targets["commits"]
            .written_by(label)
            .selectExpr("slice_start", "1L AS commit_count")
        )
        if slices_table.exists():
            counts_df = counts_df.unionByName(slices_table.read())
        index = grid.floor("slice_start")
        range_df = explode_range(
            counts_df.selectExpr(f"min({index}) AS low", f"max({index}) AS high"),
            "low",
            "high",
            "n",
        )
        zero_counts_df = range_df.selectExpr(
            f"{grid.instant('n')} AS slice_start", "0L AS commit_count"
        )
        gap_filled_df = union_all([counts_df, zero_counts_df]).filter(
            "slice_start IS NOT NULL"
        )
        slices_table.replace(
            aggregate(
                gap_filled_df, ["slice_start"], {"commit_count": "sum(commit_count)"}
            ),
            label,
        )

    SERVICE.update(landing, sync, update_slice_counts)
    return sync
