"""Reference SQL (DuckDB dialect) for the repository jobs, used to test them.

Unlike the Spark jobs, which join per-name aggregates, this SQL joins the
raw rows on the repository name and lets shared names multiply them, so it
checks that the aggregate shortcut gives the same totals.
"""

_REPOS = r"""
repos AS (
  SELECT trim(repository_name) AS repository_name, trim(owner_login) AS owner_login,
         CAST(replace(replace(trim(created_at), 'T', ' '), 'Z', '') AS TIMESTAMP) AS created_at,
         CAST(replace(replace(trim(updated_at), 'T', ' '), 'Z', '') AS TIMESTAMP) AS updated_at,
         CAST(trim(stargazers_count) AS INTEGER) AS stargazers_count,
         CAST(trim(forks_count) AS INTEGER) AS forks_count
  FROM repositories)"""

_CONTRIBS = r"""
contribs AS (
  SELECT trim(repository) AS repository, trim(login) AS login,
         CASE WHEN regexp_full_match(coalesce(trim(contributions), ''), '[+-]?[0-9]+')
              THEN coalesce(try_cast(trim(contributions) AS INTEGER), 0) ELSE 0 END AS contributions
  FROM contributions)"""

_JOINED = "WITH " + _REPOS + "," + _CONTRIBS + """,
joined AS (SELECT r.*, c.login, c.contributions FROM contribs c JOIN repos r ON c.repository = r.repository_name)"""

REPOSITORY_LOAD = "WITH " + _REPOS + "\nSELECT * FROM repos"

CONTRIBUTION_LOAD = "WITH " + _CONTRIBS + "\nSELECT * FROM contribs"

TABLE_PROFILE = "WITH " + _REPOS + """
SELECT 'stargazers_count' AS column_name, count(stargazers_count) AS num_values, avg(stargazers_count) AS mean,
       stddev_samp(stargazers_count) AS stddev, min(stargazers_count) AS min_value, max(stargazers_count) AS max_value
FROM repos
UNION ALL
SELECT 'forks_count', count(forks_count), avg(forks_count), stddev_samp(forks_count), min(forks_count),
       max(forks_count)
FROM repos"""

NEWEST_REPOSITORIES = "WITH " + _REPOS + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, repository_name, owner_login) AS INTEGER) AS rank, *
  FROM repos) WHERE rank <= 10"""

DISTINCT_OWNERS = "WITH " + _REPOS + "\nSELECT DISTINCT owner_login FROM repos"

MULTI_REPO_OWNERS = "WITH " + _REPOS + """
SELECT owner_login, count(*) AS num_repositories FROM repos GROUP BY owner_login HAVING count(*) > 1"""

REPOSITORIES_PER_YEAR = "WITH " + _REPOS + """
SELECT CAST(year(created_at) AS INTEGER) AS year, count(*) AS num_repositories FROM repos GROUP BY 1"""

DISTINCT_CONTRIBUTORS = "WITH " + _CONTRIBS + "\nSELECT DISTINCT login FROM contribs"

PROLIFIC_CONTRIBUTORS = "WITH " + _CONTRIBS + """
SELECT login FROM contribs GROUP BY login HAVING count(*) > 20"""

REPOSITORY_CONTRIBUTION_STATS = "WITH " + _CONTRIBS + """
SELECT repository, count(*) AS num_contributors, avg(contributions) AS mean_contributions
FROM contribs GROUP BY repository"""

STARS_OVER_CONTRIBUTIONS = _JOINED + """
SELECT repository_name, max(stargazers_count) AS max_stars, CAST(sum(contributions) AS BIGINT) AS total_contributions,
       CAST(max(stargazers_count) - sum(contributions) AS BIGINT) AS gap
FROM joined GROUP BY repository_name HAVING max(stargazers_count) > sum(contributions)"""

FORKS_OVER_CONTRIBUTIONS = _JOINED + """
SELECT repository_name, forks_count, CAST(sum(contributions) AS BIGINT) AS total_contributions
FROM joined GROUP BY repository_name, forks_count HAVING forks_count > sum(contributions)"""

CONTRIBUTOR_STAR_REACH = _JOINED + """
SELECT login, CAST(sum(stargazers_count) AS BIGINT) AS total_stars FROM joined
GROUP BY login HAVING sum(stargazers_count) > 50000"""

REPOSITORY_SUMMARY = _JOINED + """
SELECT repository_name, stargazers_count, forks_count, count(*) AS num_contributors
FROM joined GROUP BY repository_name, stargazers_count, forks_count"""

CONTRIBUTIONS_BY_CREATION_YEAR = _JOINED + """
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(sum(contributions) AS BIGINT) AS total_contributions
FROM joined GROUP BY 1"""

REPOSITORY_BUS_FACTOR = "WITH " + _CONTRIBS[1:] + r""",
shares AS (
  SELECT repository, login, sum(contributions) AS share FROM contribs WHERE contributions >= 1 GROUP BY ALL),
ranked AS (
  SELECT *, sum(share) OVER (PARTITION BY repository) AS total,
         sum(share) OVER (PARTITION BY repository ORDER BY share DESC, login ROWS UNBOUNDED PRECEDING) - share AS before
  FROM shares)
SELECT repository, count(*) AS num_contributors, max(total)::BIGINT AS total_contributions,
       count(*) FILTER (2 * before < total) AS bus_factor, max(share) / max(total)::DOUBLE AS top_share
FROM ranked GROUP BY repository"""

# Compares every pair of repositories that share a login.
RELATED_REPOSITORIES = "WITH " + _CONTRIBS + """,
people AS (SELECT DISTINCT repository, login FROM contribs WHERE contributions >= 1),
sizes AS (SELECT repository, count(*) AS size FROM people GROUP BY repository),
shared AS (SELECT a.repository, b.repository AS related, count(*) AS num_shared FROM people a JOIN people b USING (login)
           WHERE a.repository <> b.repository GROUP BY ALL),
scored AS (SELECT s.repository, related, num_shared, num_shared / (x.size + y.size - num_shared) AS similarity
           FROM shared s JOIN sizes x ON s.repository = x.repository JOIN sizes y ON s.related = y.repository),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repository ORDER BY similarity DESC, num_shared DESC, related) AS position
           FROM scored)
SELECT repository, position, related, num_shared, similarity FROM ranked WHERE position <= 10"""
