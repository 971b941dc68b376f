"""Labelled URLs to train the URL filter on: invented ones, of unwanted and of ordinary sites."""

UNWANTED = """\
http://www.lucky-casino.example.com/en/12
https://casino-royale-bonus.example.net/play
http://online-casinos.example.org/de/88.html
https://m.vegas-slots.example.com/fr/7
http://freeslots.example.net/spin/
https://www.poker-stars-night.example.org/en/table/4
http://texas-poker.example.com/join?ref=x
https://sports-bets.example.net/en/311
http://bestbets.example.com/odds/today
https://live-betting.example.org/es/19
http://www.betwin.example.com/en/5#top
https://lottery-winner.example.net/claim
http://big-lotto-jackpot.example.com/en/66
https://roulette-wheel.example.org/de/3
http://www.win-big-money.example.com/fr/21
https://blog.easy-winnings.example.net/en/9
http://jackpot-city.example.org/bonus
https://gambling-tips.example.com/en/140
http://cheap-viagra.example.net/buy
https://www.pills-direct.example.com/en/450
http://discount-pills.example.org/order?id=3
https://cheap-meds.example.com/es/8.html
http://no-prescription-pharmacy.example.net/en/2
https://m.diet-pills.example.com/lose-weight-fast
http://miracle-slimming.example.org/fr/17
https://buy-steroids.example.com/de/31
http://cheap-cialis-online.example.net/en/77
https://www.male-enhancement.example.org/try
http://adult-videos.example.com/en/18
https://adultcams.example.net/live
http://www.xxx-movies.example.org/fr/69
https://free-porn.example.com/en/1
http://pornhd.example.net/watch/55
https://m.sexy-girls.example.com/de/12
http://hot-singles.example.org/meet?ref=ad
https://live-sex-chat.example.net/es/4
http://www.escort-service.example.com/en/30
https://nude-photos.example.org/en/260
http://adult-dating.example.com/join
https://naked-cams.example.net/fr/5.html
http://payday-loans.example.com/en/apply
https://www.quick-loan.example.net/de/90
http://instant-cash-advance.example.org/en/6
https://bad-credit-loans.example.com/es/13
http://get-rich-quick.example.net/secret
https://free-money-now.example.com/en/44
http://crypto-doubler.example.org/send
https://bitcoin-giveaway.example.com/fr/2
http://www.forex-profits.example.net/en/801
https://work-from-home-cash.example.org/start
http://make-money-fast.example.com/de/15
https://free-iphone-prize.example.net/claim?id=9
http://you-won-a-prize.example.com/en/3
https://free-gift-cards.example.org/es/71
http://www.free-ringtones.example.com/get
https://surveys-for-cash.example.net/en/28
http://replica-watches.example.com/en/shop/2
https://fake-rolex.example.org/fr/33
http://cheap-handbags-outlet.example.net/sale
https://www.cheap-essays.example.com/order
http://buy-followers.example.org/en/1000
https://buy-cheap-likes.example.com/de/7
http://spam-links.example.net/en/512
https://link-farm.example.com/page/9
http://spammy-directory.example.org/fr/64
https://www.seo-backlinks.example.net/buy
http://seo-spam.example.com/en/20
https://content-farm.example.org/es/99.html
http://ads-server.example.com/click?id=8
https://ads.example.net/banner/12
http://pop-ads.example.org/en/4
https://adserver-track.example.com/r?u=1
http://click-tracker.example.net/go/77
https://tracking-pixel.example.com/p.gif
http://www.ad-clicks.example.org/de/41
https://track-ads.example.com/fr/6
http://warez-download.example.net/en/crack
https://cracked-software.example.com/keygen
http://free-serials.example.org/es/23
https://torrent-movies-free.example.com/en/14
http://account-verify-login.example.net/secure
https://bank-login-update.example.com/en/confirm
http://password-reset-alert.example.org/de/1
https://virus-warning.example.com/scan-now
"""

ORDINARY = """\
http://www.city-library.example.org/en/12
https://library.example.net/opening-hours
http://townhall.example.com/de/88.html
https://m.weather.example.com/fr/7
http://weather-station.example.net/today/
https://www.history-museum.example.org/en/exhibits/4
http://art-gallery.example.com/visit?ref=x
https://daily-news.example.net/en/311
http://morningpost.example.com/politics/today
https://local-herald.example.org/es/19
http://www.gazette.example.com/en/5#top
https://evening-paper.example.net/letters
http://ideas-journal.example.com/en/66
https://philosophy.example.org/de/3
http://www.university.example.com/fr/21
https://blog.mathematics.example.net/en/9
http://physics-notes.example.org/lectures
https://chemistry.example.com/en/140
http://primary-school.example.net/calendar
https://www.teachers.example.com/en/450
http://student-union.example.org/clubs?id=3
https://language-course.example.com/es/8.html
http://dictionary.example.net/en/2
https://m.translation.example.com/words
http://grammar.example.org/fr/17
https://poetry.example.com/de/31
http://short-stories.example.net/en/77
https://www.bookshop.example.org/authors
http://recipes.example.com/en/18
https://kitchen-garden.example.net/tomatoes
http://www.bakery.example.org/fr/69
https://bread-and-butter.example.com/en/1
http://vegetarian-cooking.example.net/soups/55
https://m.gardening.example.com/de/12
http://birdwatching.example.org/spring?ref=feed
https://hiking-trails.example.net/es/4
http://www.mountains.example.com/en/30
https://national-park.example.org/en/260
http://camping.example.com/sites
https://sailing-club.example.net/fr/5.html
http://football-results.example.com/en/league
https://www.athletics.example.net/de/90
http://cycling.example.org/en/6
https://swimming-pool.example.com/es/13
http://chess-club.example.net/openings
https://hospital.example.com/en/44
http://health-advice.example.org/children
https://dentist.example.com/fr/2
http://www.nursing.example.net/en/801
https://pharmacy-museum.example.org/collection
http://veterinary.example.com/de/15
https://insurance-guide.example.net/terms?id=9
http://savings-bank.example.com/en/3
https://tax-office.example.org/es/71
http://www.parliament.example.com/debates
https://court-records.example.net/en/28
http://railway.example.com/en/timetable/2
https://bus-routes.example.org/fr/33
http://airport.example.net/arrivals
https://www.travel-diary.example.com/lisbon
http://hotel-garni.example.org/en/1000
https://maps.example.com/de/7
http://open-source.example.net/en/512
https://programming.example.com/page/9
http://database-manual.example.org/fr/64
https://www.software-docs.example.net/install
http://electronics.example.com/en/20
https://astronomy.example.org/es/99.html
http://telescope.example.com/planets?id=8
https://geology.example.net/rocks/12
http://river-levels.example.org/en/4
https://farming-today.example.com/harvest
http://orchestra.example.net/concerts/77
https://folk-music.example.com/songs.html
http://www.theatre.example.org/de/41
https://film-reviews.example.com/fr/6
http://photography.example.net/en/lenses
https://architecture.example.com/bridges
http://carpentry.example.org/es/23
https://knitting-patterns.example.com/en/14
http://neighbourhood.example.net/meeting
https://charity-shop.example.com/en/donate
http://volunteers.example.org/de/1
https://fire-brigade.example.com/safety
http://blog.robert.example.net/es/533/
https://blog.maria.example.com/en/16?page=2
http://www.martin-smith.example.org/fr/229
https://family-tree.example.net/en/785.html
http://m.anderson.example.com/de/498
https://lighthouse.example.org/en/863#top
http://model-trains.example.net/fr/510/
https://www.village-hall.example.com/en/814?utm_source=feed
http://county-council.example.com/de/175
https://blog.old-buildings.example.org/en/403.html
"""
