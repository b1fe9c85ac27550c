import pytest

from flowscope.operators import repositories as R

RAW = "repository_name string, owner_login string, created_at string, updated_at string, " \
      "stargazers_count string, forks_count string, language string, description string"


def test_strict_load_fails_on_bad_value(spark):
    good = ("r", "o", "2014-05-06T07:08:09Z", "2014-05-06T07:08:09Z", "3", "1", None, None)
    bad = ("r", "o", "2014-05-06T07:08:09Z", "2014-05-06T07:08:09Z", "3.0", "1", None, None)
    assert R.clean_repositories(spark.createDataFrame([good], RAW)).count() == 1
    with pytest.raises(Exception):
        R.clean_repositories(spark.createDataFrame([good, bad], RAW)).select("owner_login").collect()


def test_shared_names_multiply_like_a_join(spark):
    repos = R.clean_repositories(spark.createDataFrame([
        ("blog", "a", "2014-01-01T00:00:00Z", "2014-01-01T00:00:00Z", "11", "4", None, None),
        ("blog", "b", "2015-01-01T00:00:00Z", "2015-01-01T00:00:00Z", "7", "4", None, None),
        ("solo", "c", "2015-01-01T00:00:00Z", "2015-01-01T00:00:00Z", "1", "0", None, None)], RAW))
    contribs = R.clean_contributions(spark.createDataFrame(
        [("blog", "x", "2"), ("blog", "y", " 3 "), ("blog", "x", "n/a"), ("none", "z", "9")],
        "repository string, login string, contributions string"))
    stars = {r.repository_name: (r.max_stars, r.total_contributions)
             for r in R.stars_over_contributions(repos, contribs).collect()}
    assert stars == {"blog": (11, 10)}
    assert {(r.repository_name, r.forks_count): r.total_contributions
            for r in R.forks_over_contributions(repos, contribs).collect()} == {}
    reach = {r.login: r.total_stars for r in R.contributor_star_reach(repos, contribs, more_than=0).collect()}
    assert reach == {"x": 36, "y": 18}
    years = {r.year: r.total_contributions for r in R.contributions_by_creation_year(repos, contribs).collect()}
    assert years == {2014: 5, 2015: 5}
    summary = {(r.repository_name, r.stargazers_count): r.num_contributors
               for r in R.repository_summary(repos, contribs).collect()}
    assert summary == {("blog", 11): 3, ("blog", 7): 3}
