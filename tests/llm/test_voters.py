"""What toxicity voters and the URL classifier make of texts and URLs that they haven't learned from."""

from bazaarflow.llm import toxicity, urls


def test_voters_see_through_compounds_disguises_and_phrases():
    # Insults made up for the test.
    model = toxicity.train([])
    toxic = ["Du Vollidiot", "what an 1d10t", "you i d i o t", "just SHUT  up now", "st\u00fapid? no, stupid", "b@stard"]
    clean = ["", "a closer look at 10 idioms", "order 4711 for anna@mail.test", "A. B. C. and D.", "shutters up"]
    assert (model.score(toxic) > 0.5).all()
    assert (model.score(clean) < 0.1).all()
    assert "\u4e16\u754c\u5730" in toxicity.signals("\u4f60\u597d\u4e16\u754c\u5730\u56fe")


def test_url_classifier_on_urls_kept_aside(spark):
    # Labelled by hand and not part of the training table.
    block = ["https://casino-palace.test/en/4", "https://sexy-cams.test/de/7", "https://online-pills.test/fr/12",
             "https://spam-mailer.test/es/3", "https://ads-tracking.test/en/8", "https://win-money.test/de/5",
             "https://porn-videos.test/fr/9", "https://poker-slots.test/en/2", "https://crack-keygen.test/x",
             "https://adult-tube.test/es/1"]
    allow = ["https://school-library.test/en/4", "https://museum-berlin.test/de/7", "https://recettes-du-jardin.test/fr/12",
             "https://noticias-locales.test/es/3", "https://history-review.test/en/8", "https://garden-school.test/de/5",
             "https://music-archive.test/fr/9", "https://city-maps.test/en/2", "https://weather-news.test/x",
             "https://bird-photos.test/es/1"]
    pages = spark.createDataFrame([(u,) for u in block + allow], "url string")
    model = urls.fit_url_classifier(urls.labelled_urls(spark))
    said = {r.url: r.verdict for r in urls.judge_urls(pages, [], model).collect()}
    wrong = [u for u in block if said[u] != "block"] + [u for u in allow if said[u] != "allow"]
    assert len(wrong) <= 2, wrong
