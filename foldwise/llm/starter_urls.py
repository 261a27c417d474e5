"""A small seed dataset of labelled URLs for using the URL filter without custom labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from foldwise.functions.vectors import array_literal
from foldwise.llm.url_filter import ALLOW, BLOCK

# Synthetic URLs under reserved domains, one per host. These imitate gambling, pharmacy spam,
# adult, piracy, scam and advertising sites.
_BLOCKED_URLS = """
    lucky-casino.example/play/slots  www.casino777.example.net/bonus  royalcasino.example.org/de/
    m.vegas-slots.example.com/free-spins  megaslots.example/jackpot/17  jackpot-city.example.net/
    pokerstarz.example/cash/tables  www.live-poker.example.org/fr/bonus
    spin2win.example/roulette  roulette-system.example.com/win-every-time
    topbets.example/live/odds  bets24.example.net/es/  www.sports-betting.example/free-bets
    betting-tips.example.org/2024/odds  www.pkr.example/poker  win-lottery.example/jackpot.html
    blog.quorvex.example/best-online-casino  lottery4u.example/buy  cheap-pills.example/order
    www.pills-direct.example.net/viagra  dietpills.example.org/en/412
    buy-viagra.example/no-prescription  rx-cialis.example.com/cheap
    meds4less.example/cialis-20mg  steroids-shop.example/cart
    www.nardwick.example.org/wp-content/buy-steroids-online
    cheapmeds.example.net/no-prescription/  xxx-videos.example/hot  www.freeporn.example.org/
    porn-tube.example.net/watch/9921  adult-dating.example/signup  m.sexcams.example.com/live
    hot-escorts.example/city/london  www.vip-escort.example.net/fr/  nude-pics.example/gallery/3
    adultvideos.example.org/xxx/77  www.zelmo.example/sex/nude-girls  livecams.example/adult/chat
    warez-zone.example/downloads  www.fullwarez.example.net/crack  torrent-bay.example.org/top100
    fasttorrents.example/movies/2023  keygen-hub.example.com/serials
    crackz.example/office-keygen  www.tolvan.example.net/files/photo-editor-crack.zip
    free-movies.example/torrent/58  payday-loans.example/apply  www.fastcash.example.org/payday
    instant-loans.example.net/cash-now  win-a-prize.example/claim
    crypto-giveaway.example.com/double-your-coins  prizes.example/giveaway
    secure-login-verify.example/account  www.bnk-verify.example.net/login.php
    get-rich.example/cash  replica-watches.example/sale  www.luxreplica.example.org/cheap-bags
    spam-mailer.example/bulk  spamlinks.example.net/en/1044  ads.clicknet.example/banner/300x250
    adserver.example.org/click  tracker.adflow.example.net/pixel.gif  popup-ads.example/redirect
    click-tracker.example.com/r/8  linkfarm.example/seo/backlinks  buy-backlinks.example.org/
    malware-host.example/payload.exe  casino-bonus.example.net/slots/jackpot
    www.poker-casino.example.com/roulette  m.betting-win.example/poker/bets
    slots-casino.example.org/es/free-spins  www.lottery-jackpot.example.com/win-cash
    bets-online.example/casino/live  viagra-pills.example.com/buy-cheap
    www.cialis-meds.example/order-pills  m.steroids-direct.example.net/buy
    rx-meds.example.org/viagra/no-prescription  www.xxx-porn.example/sex-videos
    adult-cams.example.net/nude/live  m.sex-dating.example.org/hot-girls
    www.escort-girls.example.com/adult  pornhd.example/xxx/cams  crack-keygen.example.org/warez
    www.torrent-warez.example/free-movies  m.serials.example.com/keygen/crack
    cash-loans.example.com/payday/apply  www.giveaway-prize.example.net/win/claim
    verify-account.example.org/secure/login  m.replica-bags.example/buy-cheap
    www.seo-backlinks.example.net/spam  banner-ads.example.org/click/tracker
    popup.adtracker.example/ads/redirect"""

# These imitate legitimate sites. Most hostnames do not indicate the site's topic.
_ALLOWED_URLS = """
    www.daily-news.example/world/2024/05/summit  news.example.org/en/science
    citynews.example.net/  en.wiki.example/wiki/Photosynthesis  de.wiki.example/wiki/Geschichte
    wiki.retro.example.net/faq  docs.toolkit.example/3/tutorial/  docs.example.com/api/index.html
    www.manuals.example/printer/12  library.example.org/catalogue
    www.town-library.example/opening-hours  archive.example.net/1998/
    www.science-today.example/articles/88  journal.example.org/vol12/issue3
    research.example/papers  www.university.example/admissions
    cs.uni-nord.example/lectures/algorithms  school.example.net/es/
    www.museum.example.org/fr/collections  history-notes.example/rome
    www.art-museum.example/visit  health.example.org/topics/sleep  www.clinic.example/patients
    pharmacology.example.net/course/2  recipes.example/soup/lentil
    www.omas-rezepte.example/kuchen  cuisine.example.org/fr/recettes/5  travel-diary.example/peru
    www.viajes.example.net/es/rutas  weather.example.com/forecast/oslo
    music-theory.example/scales  www.choir.example.org/concerts  books.example.net/review/301
    forum.gardeners.example/thread/4410  www.allotment.example/blog/beans
    birds.example.org/atlas  sports.example.com/football/results  www.chess-club.example/events
    runners.example.net/training  council.example.org/minutes/2023
    www.gemeinde.example/de/rathaus  mairie.example/services  magazine.example.net/essays/
    www.theatre.example/programme  photography.example.org/gallery/9
    software.example/downloads/stable  code.example.net/project/issues/71  status.example.com/
    dictionary.example.org/word/better  www.language-school.example/adult-education
    maths.example/pi  www.essex-history.example/parishes  alphabet.example.net/letters
    www.roads.example.org/works  engineering.example/bridges.html  www.cooperative.example/about
    charity.example.org/donate  www.hartwell.example.com/  thorne.example.org/en/2210
    blog.marlowe.example.net/2021/11/notes  m.okonkwo.example/page/17
    www.svensson.example.org/de/88.html  tanaka.example.net/index.html
    www.brightwater.example/contact  northgate.example.com/en/team  elmstead.example.org/fr/7312
    blog.quillon.example/post/5  www.verdana.example.net/es/640/  m.ashford.example.org/en/1570
    therrin.example.net/en/93  www.ondine.example/fr/  stanhope.example.com/de/4033.html
    www.kestrel.example.org/  lindenau.example/impressum  blog.ferreira.example.com/es/2019/
    m.whitlock.example.net/  anselm.example.org/cv.pdf  www.redhill.example/shop/teapots
    nation.example.com/opinion/6  www.inglewood.example.net/en/  blog.noether.example.org/rings
    ww2.tiverton.example/news/31  edenhall.example.org/  www.haverly.example.com/jobs/204
    science-news.example.net/research/2  www.history-museum.example.com/archive
    music-forum.example/thread/9  m.school-library.example.org/books
    www.travel-notes.example/blog/2022  docs.wikitools.example.net/manual
    www.aldous.example.org/en/3307  m.ravensworth.example.com/fr/  blog.ostrova.example/notes/14
    pemberton.example.net/de/560  www.thessaly.example/about  m.ingram.example.org/es/27.html
    www.calloway.example.net/team  hendry.example/page/3  blog.unwin.example.org/essays/8
    www.lathom.example.com/en/  m.sorensen.example.net/contact  www.enderby.example.org/fr/901"""


def starter_urls(spark: SparkSession) -> DataFrame:
    """Return the ``url`` and ``verdict`` of about 190 sites; add your own rows with ``union``."""
    rows = [
        {"url": f"https://{url}", "verdict": verdict}
        for verdict, urls in ((BLOCK, _BLOCKED_URLS), (ALLOW, _ALLOWED_URLS))
        for url in urls.split()
    ]
    rows_literal = array_literal(rows, "array<struct<url: string, verdict: string>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))
