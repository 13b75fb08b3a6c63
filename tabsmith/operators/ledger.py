"""The submission ledger: best entries, listings, merges of new scores and entries.

The ledger holds one row per (project, id). Per-project answers come from
aggregates (``max_by`` / ``min_by`` over a struct that breaks ties by id)
rather than windows, so a project holding a third of the ledger is reduced
map-side. Merges are joins on (project, filename) or (project, id) and new
ids are numbered per project without funnelling a project into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.ordering import with_group_position
from tabsmith.sources.tables import LEDGER_COLUMNS

AUTO_NOTE = "Auto-added via resume"


def _best_key(score: str, higher_is_better: bool = True) -> Column:
    """Ordering key whose maximum is the best non-NULL score, lowest id on ties."""
    s = F.col(score) if higher_is_better else -F.col(score)
    return F.when(F.col(score).isNotNull(), F.struct(s.alias("s"), (-F.col("id")).alias("i")))


def flag_best(ledger: DataFrame, metric: str = "public_score", higher_is_better: bool = True) -> DataFrame:
    """is_best for the one best-scored entry per project; 0.0 is a score, NULL is not."""
    best = ledger.groupBy("project").agg(F.max_by("id", _best_key(metric, higher_is_better)).alias("_best"))
    return ledger.join(best, "project", "left").select(
        "project", "id", metric, F.coalesce(F.col("id") == F.col("_best"), F.lit(False)).alias("is_best")
    )


def top_submissions(ledger: DataFrame, metric: str = "public_score", n: int = 5, higher_is_better: bool = True) -> DataFrame:
    """The n best-scored entries per project, ties by id.

    ``row_number() <= n`` is planned as a per-partition top-n before the
    shuffle, so each task sends at most n rows per project.
    """
    order = F.col(metric).desc() if higher_is_better else F.col(metric).asc()
    w = Window.partitionBy("project").orderBy(order, F.col("id"))
    return (
        ledger.where(F.col(metric).isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= n)
        .select("project", "rank", "id", "filename", "model_name", metric)
    )


def score_text(c: Column) -> Column:
    """Score with exactly five decimals, half away from zero; '-' when NULL."""
    return F.when(c.isNull(), F.lit("-")).otherwise(F.format_string("%.5f", F.round(c, 5)))


def list_submissions(ledger: DataFrame, sort_by: str = "id", limit: int | None = None) -> DataFrame:
    """Ledger rows with scores and identifiers shortened for reading, by project.

    Within a project they are in order of ``sort_by``, a ledger column: ids ascending, anything else
    descending with nulls last. ``limit`` keeps the first so many of each project.
    """
    order = [F.col("id")] if sort_by == "id" else [F.col(sort_by).desc_nulls_last(), F.col("id")]
    if limit is not None:
        place = F.row_number().over(Window.partitionBy("project").orderBy(*order))
        ledger = ledger.withColumn("_place", place).where(F.col("_place") <= limit)
    return ledger.orderBy("project", *order).select(
        "project", "id", "filename", "model_name",
        score_text(F.col("local_cv_score")).alias("local"),
        score_text(F.col("public_score")).alias("public"),
        score_text(F.col("private_score")).alias("private"),
        F.coalesce(F.left(F.col("git_hash"), F.lit(7)), F.lit("")).alias("git_short"),
        F.coalesce(F.right(F.col("experiment_id"), F.lit(15)), F.lit("")).alias("experiment_tail"),
        F.coalesce(F.left(F.col("notes"), F.lit(25)), F.lit("")).alias("notes_head"),
    )


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Entry count and the best local, public and private score per project."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("total")]
    for short, col in (("local", "local_cv_score"), ("public", "public_score"), ("private", "private_score")):
        aggs.append(F.max_by(F.struct(F.col(col).alias("v"), F.col("id").alias("i"), F.col("model_name").alias("m")),
                             _best_key(col)).alias(f"_{short}"))
    g = ledger.groupBy("project").agg(*aggs)
    out = [F.col("project"), F.col("total")]
    for short in ("local", "public", "private"):
        out += [F.col(f"_{short}.v").alias(f"best_{short}"), F.col(f"_{short}.i").alias(f"best_{short}_id"),
                F.col(f"_{short}.m").alias(f"best_{short}_model")]
    return g.select(*out)


def best_agreement(ledger: DataFrame) -> DataFrame:
    """Whether the best local-score entry is also the best public-score entry."""
    s = ledger_summary(ledger)
    return s.select(
        "project", "best_local_id", "best_public_id",
        (F.col("best_local_id") == F.col("best_public_id")).alias("agree"),
    )


def _max_ids(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("project").agg(F.max("id").alias("_max_id"))


def new_entries_from_runs(ledger: DataFrame, pred: DataFrame) -> DataFrame:
    """One new ledger entry per test prediction run, ids continuing each project's."""
    runs = pred.where(F.col("split") == "test").groupBy("run_id").agg(
        F.first("project").alias("project"), F.first("model_name").alias("model_name"), F.max("scored_at").alias("t")
    )
    numbered = with_group_position(runs, ["project"], [F.col("t"), F.col("run_id")], "_k")
    j = numbered.join(_max_ids(ledger), "project", "left")
    return j.select(
        "project",
        (F.coalesce(F.col("_max_id"), F.lit(0)) + F.col("_k")).cast("bigint").alias("id"),
        F.date_format("t", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.concat(F.col("run_id"), F.lit(".csv")).alias("filename"),
        "model_name",
        F.lit(None).cast("double").alias("local_cv_score"),
        F.lit(None).cast("double").alias("cv_std"),
        F.lit(None).cast("double").alias("public_score"),
        F.lit(None).cast("double").alias("private_score"),
        F.lit(None).cast("string").alias("notes"),
        F.lit("{}").alias("config"),
        F.lit(None).cast("string").alias("experiment_id"),
        F.lit(None).cast("string").alias("git_hash"),
        F.lit(None).cast("string").alias("code_path"),
    )


def submission_entry(ledger: DataFrame, project: str, filename: str, model_name: str, at: datetime, local_score: float | None = None) -> DataFrame:
    """The ledger entry of one written file, its id following the project's last one."""
    known = {"project": F.lit(project), "timestamp": F.lit(at.isoformat(timespec="microseconds")), "filename": F.lit(filename),
             "model_name": F.lit(model_name), "local_cv_score": F.lit(local_score).cast("double"), "config": F.lit("{}")}
    last = ledger.where(F.col("project") == project).agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"))
    types = dict(ledger.dtypes)
    return last.select(*[F.col("id") if c == "id" else known.get(c, F.lit(None)).cast(types[c]).alias(c) for c in LEDGER_COLUMNS])


def append_submissions(ledger: DataFrame, pred: DataFrame) -> DataFrame:
    """The new entries for every test run (the ledger itself is appended by the job)."""
    return new_entries_from_runs(ledger, pred).select(
        "project", "id", "timestamp", "filename", "model_name", "local_cv_score", "public_score", "config"
    )


def first_feed_rows(feed: DataFrame) -> DataFrame:
    """Per (project, fileName): the feed row with the lowest position."""
    return feed.groupBy("project", "fileName").agg(
        F.min_by(F.struct("pos", "date", "publicScore", "privateScore"), F.col("pos")).alias("r")
    ).select("project", "fileName", "r.pos", "r.date", "r.publicScore", "r.privateScore")


def _first_entry_by_name(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("project", "filename").agg(F.min("id").alias("_target_id"))


def update_scores(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Overwrite public and private scores by entry id, only with non-NULL new values."""
    firsts = first_feed_rows(feed)
    targets = _first_entry_by_name(ledger).join(
        firsts.withColumnRenamed("fileName", "filename"), ["project", "filename"]
    ).select("project", F.col("_target_id").alias("id"), "publicScore", "privateScore")
    j = ledger.join(targets, ["project", "id"], "left")
    return j.select(
        "project", "id",
        F.coalesce(F.col("publicScore"), F.col("public_score")).alias("public_score"),
        F.coalesce(F.col("privateScore"), F.col("private_score")).alias("private_score"),
    )


def merge_feed(ledger: DataFrame, firsts: DataFrame) -> DataFrame:
    """Merge first feed rows into the ledger: fill known files, insert unknown ones.

    A name whose first row has no public score changes nothing. A known name
    sets the public score of its lowest-id entry and fills an empty local
    score. An unknown name becomes a new entry, numbered after the project's
    largest id in order of feed position. The private score is not stored.
    """
    scored = firsts.where(F.col("publicScore").isNotNull())
    targets = _first_entry_by_name(ledger)
    known = scored.join(
        targets.withColumnRenamed("filename", "fileName"), ["project", "fileName"], "inner"
    ).select("project", F.col("_target_id").alias("id"), F.col("publicScore").alias("_new"))
    updated = ledger.join(known, ["project", "id"], "left").select(
        "project", "id", "timestamp", "filename", "model_name",
        F.when(F.col("_new").isNotNull(), F.coalesce(F.col("local_cv_score"), F.col("_new")))
        .otherwise(F.col("local_cv_score")).alias("local_cv_score"),
        "cv_std",
        F.coalesce(F.col("_new"), F.col("public_score")).alias("public_score"),
        "private_score", "notes", "config", "experiment_id", "git_hash", "code_path",
    )
    unknown = scored.join(
        targets.withColumnRenamed("filename", "fileName"), ["project", "fileName"], "left_anti"
    )
    numbered = with_group_position(unknown, ["project"], [F.col("pos")], "_k").join(_max_ids(ledger), "project", "left")
    inserted = numbered.select(
        "project",
        (F.coalesce(F.col("_max_id"), F.lit(0)) + F.col("_k")).cast("bigint").alias("id"),
        F.concat(F.regexp_replace(F.col("date"), " ", "T"), F.lit(".000000")).alias("timestamp"),
        F.col("fileName").alias("filename"),
        F.col("fileName").alias("model_name"),
        F.col("publicScore").alias("local_cv_score"),
        F.lit(None).cast("double").alias("cv_std"),
        F.col("publicScore").alias("public_score"),
        F.lit(None).cast("double").alias("private_score"),
        F.lit(AUTO_NOTE).alias("notes"),
        F.lit("{}").alias("config"),
        F.lit(None).cast("string").alias("experiment_id"),
        F.lit(None).cast("string").alias("git_hash"),
        F.lit(None).cast("string").alias("code_path"),
    )
    return updated.unionByName(inserted).select(*LEDGER_COLUMNS)


def score_ingest(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """The whole ledger after merging a downloaded score feed."""
    return merge_feed(ledger, first_feed_rows(feed))


def member_match(names: Column, user: str) -> Column:
    """Whether a comma-separated member list holds ``user`` exactly, ignoring case."""
    members = F.split(names, ",")
    return F.exists(members, lambda m: F.lower(F.regexp_replace(m, r"^\s+|\s+$", "")) == F.lit(user.lower()))


def leaderboard_position(board: DataFrame, user: str) -> DataFrame:
    """Per snapshot: the user's best-ranked team, the number of teams and the percentile."""
    hit = member_match(F.col("TeamMemberUserNames"), user)
    g = board.groupBy("snapshot_id").agg(
        F.first("project").alias("project"),
        F.count(F.lit(1)).alias("total"),
        F.min_by(F.struct("Rank", "Score", "SubmissionCount", "TeamName"), F.when(hit, F.col("Rank"))).alias("m"),
    )
    return g.where(F.col("m").isNotNull()).select(
        "snapshot_id", "project",
        F.col("m.Rank").cast("bigint").alias("rank"),
        F.col("total").cast("bigint").alias("total"),
        (F.lit(100.0) * F.col("m.Rank") / F.col("total")).alias("percentile"),
        F.col("m.Score").alias("score"),
        F.col("m.SubmissionCount").cast("bigint").alias("submission_count"),
        F.col("m.TeamName").alias("team_name"),
    )


def user_positions(board: DataFrame) -> DataFrame:
    """Every user on every snapshot where a member's name is, or contains, the user's name.

    Users are all member names, in lower case and without outer white space. ``rank``, ``percentile`` and
    ``team_name`` are those of the best team with exactly that member, ``partial_rank`` is that of the
    best team with a member whose name contains the user's; ``total`` counts the snapshot's rows.

    Which names contain which users is found once for all snapshots: distinct names are cut into
    their pieces of every length that some user's name has, and pieces are joined with users as
    whole keys, so no name is compared with every other one.
    """
    names = F.array_distinct(F.transform(F.split("TeamMemberUserNames", ","), lambda m: F.lower(F.regexp_replace(m, r"(?U)^\s+|\s+$", ""))))
    team = F.struct(F.col("Rank").cast("bigint").alias("rank"), F.col("TeamName").alias("team_name"))
    members = board.select("snapshot_id", team.alias("team"), F.explode(names).alias("name")).where("name != ''")
    best = members.groupBy("snapshot_id", "name").agg(F.min("team").alias("team"))
    users = best.select("name").distinct()
    # one number for each length that occurs
    lengths = F.array(*[F.lit(r[0]) for r in users.select(F.length("name")).distinct().collect()] or [F.lit(0)])
    size = F.length("name")
    pieces = F.flatten(F.transform(F.filter(lengths, lambda n: n <= size), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.substring(F.col("name"), at, n))))
    inside = users.select("name", F.explode(F.array_distinct(pieces)).alias("user"))
    found = inside.join(users.withColumnRenamed("name", "user"), "user", "left_semi")
    own = F.when(F.col("name") == F.col("user"), F.col("team"))
    placed = best.join(found, "name").groupBy("user", "snapshot_id").agg(F.min(own).alias("own"), F.min("team.rank").alias("partial_rank"))
    totals = board.groupBy("snapshot_id").agg(F.count("*").alias("total"))
    return placed.join(totals, "snapshot_id").select(
        "user", "snapshot_id", "total", F.col("own.rank").alias("rank"), (100.0 * F.col("own.rank") / F.col("total")).alias("percentile"),
        F.col("own.team_name").alias("team_name"), "partial_rank")


USER_POSITIONS_SQL = r"""
WITH m AS (SELECT DISTINCT snapshot_id, "Rank" AS rank, "TeamName" AS team_name,
                  lower(regexp_replace(unnest(string_split("TeamMemberUserNames", ',')), '^\s+|\s+$', '', 'g')) AS name FROM board_rows),
u AS (SELECT DISTINCT name AS "user" FROM m WHERE name <> ''),
inside AS (SELECT u."user", n."user" AS name FROM u JOIN u n ON contains(n."user", u."user")),
t AS (SELECT snapshot_id, count(*) AS total FROM board_rows GROUP BY snapshot_id),
p AS (SELECT i."user", m.snapshot_id, min(m.rank) AS partial_rank, min(m.rank) FILTER (m.name = i."user") AS rank,
             arg_min(m.team_name, (m.rank, m.team_name)) FILTER (m.name = i."user") AS team_name
      FROM inside i JOIN m USING (name) GROUP BY i."user", m.snapshot_id)
SELECT p."user", p.snapshot_id, t.total::BIGINT AS total, p.rank::BIGINT AS rank, 100.0::DOUBLE * p.rank / t.total AS percentile,
       p.team_name, p.partial_rank::BIGINT AS partial_rank
FROM p JOIN t USING (snapshot_id)
"""


def latest_experiments(runs: DataFrame, n: int = 10) -> DataFrame:
    """The n newest runs per project (ids start with their time) with their code state."""
    w = Window.partitionBy("project").orderBy(F.col("experiment_id").desc())
    files = F.col("git.uncommitted_files")
    return (
        runs.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= n)
        .select(
            "project", "rank", "experiment_id", "model_name", "code_hash",
            F.col("git.hash_short").alias("hash_short"),
            F.col("git.branch").alias("branch"),
            F.col("git.has_uncommitted_changes").alias("has_uncommitted_changes"),
            F.when(F.col("git").isNotNull(), F.when(files.isNull(), F.lit(0)).otherwise(F.size(files)))
            .cast("bigint").alias("n_uncommitted"),
        )
    )


FLAG_BEST_SQL = """
WITH b AS (SELECT project, arg_max(id, (public_score, -id)) AS best FROM ledger
           WHERE public_score IS NOT NULL GROUP BY project)
SELECT l.project, l.id, l.public_score, coalesce(l.id = b.best, false) AS is_best
FROM ledger l LEFT JOIN b USING (project)
"""

TOP_SUBMISSIONS_SQL = """
SELECT project, rank, id, filename, model_name, public_score FROM (
  SELECT *, row_number() OVER (PARTITION BY project ORDER BY public_score DESC, id)::BIGINT AS rank
  FROM ledger WHERE public_score IS NOT NULL) WHERE rank <= 5
"""

LIST_SUBMISSIONS_SQL = """
SELECT project, id, filename, model_name,
  CASE WHEN local_cv_score IS NULL THEN '-' ELSE printf('%.5f', round(local_cv_score, 5)) END AS local,
  CASE WHEN public_score IS NULL THEN '-' ELSE printf('%.5f', round(public_score, 5)) END AS public,
  CASE WHEN private_score IS NULL THEN '-' ELSE printf('%.5f', round(private_score, 5)) END AS private,
  coalesce(left(git_hash, 7), '') AS git_short,
  coalesce(right(experiment_id, 15), '') AS experiment_tail,
  coalesce(left(notes, 25), '') AS notes_head
FROM ledger ORDER BY project, id
"""

LEDGER_SUMMARY_SQL = """
WITH
l AS (SELECT project, arg_max((local_cv_score, id, model_name), (local_cv_score, -id)) AS b FROM ledger
      WHERE local_cv_score IS NOT NULL GROUP BY project),
p AS (SELECT project, arg_max((public_score, id, model_name), (public_score, -id)) AS b FROM ledger
      WHERE public_score IS NOT NULL GROUP BY project),
r AS (SELECT project, arg_max((private_score, id, model_name), (private_score, -id)) AS b FROM ledger
      WHERE private_score IS NOT NULL GROUP BY project),
t AS (SELECT project, count(*)::BIGINT AS total FROM ledger GROUP BY project)
SELECT t.project, t.total,
  l.b[1] AS best_local, l.b[2] AS best_local_id, l.b[3] AS best_local_model,
  p.b[1] AS best_public, p.b[2] AS best_public_id, p.b[3] AS best_public_model,
  r.b[1] AS best_private, r.b[2] AS best_private_id, r.b[3] AS best_private_model
FROM t LEFT JOIN l USING (project) LEFT JOIN p USING (project) LEFT JOIN r USING (project)
"""

BEST_AGREEMENT_SQL = """
WITH
l AS (SELECT project, arg_max(id, (local_cv_score, -id)) AS i FROM ledger WHERE local_cv_score IS NOT NULL GROUP BY project),
p AS (SELECT project, arg_max(id, (public_score, -id)) AS i FROM ledger WHERE public_score IS NOT NULL GROUP BY project),
t AS (SELECT DISTINCT project FROM ledger)
SELECT t.project, l.i AS best_local_id, p.i AS best_public_id, l.i = p.i AS agree
FROM t LEFT JOIN l USING (project) LEFT JOIN p USING (project)
"""

UPDATE_SCORES_SQL = """
WITH f AS (SELECT project, fileName, arg_min((publicScore, privateScore), pos) AS r FROM score_feed GROUP BY project, fileName),
t AS (SELECT project, filename, min(id) AS id FROM ledger GROUP BY project, filename),
u AS (SELECT t.project, t.id, f.r[1] AS pub, f.r[2] AS priv FROM t JOIN f ON t.project = f.project AND t.filename = f.fileName)
SELECT l.project, l.id, coalesce(u.pub, l.public_score) AS public_score, coalesce(u.priv, l.private_score) AS private_score
FROM ledger l LEFT JOIN u USING (project, id)
"""

LEADERBOARD_POSITION_SQL = """
WITH m AS (SELECT snapshot_id, Rank FROM board_rows
           WHERE list_contains(list_transform(string_split(TeamMemberUserNames, ','), lambda x: lower(trim(x))), 'ann')),
b AS (SELECT snapshot_id, min(Rank) AS r FROM m GROUP BY snapshot_id),
t AS (SELECT snapshot_id, any_value(project) AS project, count(*) AS total FROM board_rows GROUP BY snapshot_id)
SELECT b.snapshot_id, t.project, b.r::BIGINT AS rank, t.total::BIGINT AS total, 100.0 * b.r / t.total AS percentile,
       x.Score AS score, x.SubmissionCount::BIGINT AS submission_count, x.TeamName AS team_name
FROM b JOIN t USING (snapshot_id) JOIN board_rows x ON x.snapshot_id = b.snapshot_id AND x.Rank = b.r
"""

LATEST_EXPERIMENTS_SQL = """
SELECT project, rank, experiment_id, model_name, code_hash, git.hash_short AS hash_short, git.branch AS branch,
       git.has_uncommitted_changes AS has_uncommitted_changes,
       CASE WHEN git IS NULL THEN NULL ELSE coalesce(len(git.uncommitted_files), 0) END::BIGINT AS n_uncommitted
FROM (SELECT *, row_number() OVER (PARTITION BY project ORDER BY experiment_id DESC)::BIGINT AS rank FROM experiment_runs)
WHERE rank <= 10
"""

SCORE_INGEST_SQL = """
WITH f AS (SELECT project, fileName, arg_min((pos, date, publicScore), pos) AS r FROM score_feed GROUP BY project, fileName),
s AS (SELECT project, fileName, r[1] AS pos, r[2] AS date, r[3] AS pub FROM f WHERE r[3] IS NOT NULL),
t AS (SELECT project, filename, min(id) AS id FROM ledger GROUP BY project, filename),
k AS (SELECT t.project, t.id, s.pub FROM s JOIN t ON s.project = t.project AND s.fileName = t.filename),
mx AS (SELECT project, max(id) AS m FROM ledger GROUP BY project),
n AS (SELECT s.*, row_number() OVER (PARTITION BY s.project ORDER BY s.pos) AS k FROM s
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.project = s.project AND t.filename = s.fileName))
SELECT l.project, l.id, l.timestamp, l.filename, l.model_name,
       CASE WHEN k.pub IS NOT NULL THEN coalesce(l.local_cv_score, k.pub) ELSE l.local_cv_score END AS local_cv_score,
       l.cv_std, coalesce(k.pub, l.public_score) AS public_score, l.private_score, l.notes, l.config,
       l.experiment_id, l.git_hash, l.code_path
FROM ledger l LEFT JOIN k USING (project, id)
UNION ALL
SELECT n.project, (coalesce(mx.m, 0) + n.k)::BIGINT, replace(n.date, ' ', 'T') || '.000000', n.fileName, n.fileName,
       n.pub, NULL, n.pub, NULL, 'Auto-added via resume', '{}', NULL, NULL, NULL
FROM n LEFT JOIN mx USING (project)
"""

APPEND_SUBMISSIONS_SQL = """
WITH r AS (SELECT run_id, any_value(project) AS project, any_value(model_name) AS model_name, max(scored_at) AS t
           FROM predictions WHERE split = 'test' GROUP BY run_id),
mx AS (SELECT project, max(id) AS m FROM ledger GROUP BY project),
n AS (SELECT r.*, row_number() OVER (PARTITION BY project ORDER BY t, run_id) AS k FROM r)
SELECT n.project, (coalesce(mx.m, 0) + n.k)::BIGINT AS id, strftime(n.t AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS timestamp,
       n.run_id || '.csv' AS filename, n.model_name, NULL::DOUBLE AS local_cv_score, NULL::DOUBLE AS public_score,
       '{}' AS config
FROM n LEFT JOIN mx USING (project)
"""


def lookup_entry(ledger: DataFrame, names: DataFrame) -> DataFrame:
    """For each (project, filename) asked for, the ledger entry with that name and the lowest id.

    Names without an entry give no row.
    """
    asked = names.select("project", "filename").distinct()
    hits = ledger.join(asked, ["project", "filename"], "left_semi")
    return hits.groupBy("project", "filename").agg(F.min_by(F.struct(*LEDGER_COLUMNS), F.col("id")).alias("e")).select("e.*")
