import random

from exdate.llm.topics import learn_topics, term_profile_expr, split_words_expr
from tests.llm.corpora import make_df, generate_text


def test_query_plan_multiplications_scale_with_topics_not_dimensions(spark):
    rng = random.Random(5)
    documents_df = make_df(spark, [(n, generate_text(rng, 60)) for n in range(40)])
    profile_expr = f"{term_profile_expr(split_words_expr('text'))} AS profile"
    topics_df = learn_topics(
        documents_df.selectExpr("'en' AS lang", profile_expr)
    ).select("topic")
    plan = topics_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" * ") <= 2 * 8
    assert topics_df.distinct().count() == 8
