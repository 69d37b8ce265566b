"""Words by which web addresses of unwanted sites are known, by category.

Nouns stand in the singular; ``forms`` adds their plurals.
"""

from __future__ import annotations

from __future__ import annotations

from collections.abc import Iterable

#: One of these rejects an address.
STRICT = {
    "adult": """
        bangbros bdsm blowjob brazzers bukkake callgirl camgirl camsex chaturbate creampie cumshot deepthroat dildo ecchi escort
        escortgirl escortservice femdom fleshlight gangbang gloryhole handjob hentai hardcoresex livejasmin livesex milf nsfw
        onlyfans porn porner pornhub porno pornographic pornographie pornografia pornographisch pornography pornos pornstar
        pornvideo redtube rule34 sexcam sexchat sexkontakte sexshop sexting sextoy sexvideo shemale spankbang stripchat
        swingerclub threesome upskirt webcamsex whore xhamster xnxx xvideo xxx xxxx youporn
        ficken fickt fotze hure nutte bordell puta follar polla culona putain salope branlette""",
    "gambling": """
        bet365 betting betway bookmaker casino kasino casinobonus freespins livecasino onlinecasino pokerstars roulette
        slotmachine slotonline spielautomat spielbank sportsbook sportwetten togel tragamonedas apuesta""",
    "medicine": """
        cialis kamagra levitra viagra""",
    "fraud": """
        crackz keygen serialz spam spammer spamming warez""",
}
#: One of these rejects an address if it stands in the host, where it names the site; elsewhere it is a soft word.
HOST = {
    "adult": """
        adult adultfriend erotic erotica erotico erotik erotique fetish fetisch hotgirl nude nudist nudity
        sex sexe sexo sexual sexy striptease swinger vagina penis orgasm orgy boob tits pussy""",
    "gambling": "gambling gamble gambler jackpot poker wager blackjack baccarat bingo gluecksspiel",
}
#: Two different ones of these reject an address.
SOFT = {
    "adult": "amateur anal babe bikini busty dating desnuda flirt hardcore hooker horny kinky lingerie nackt naked stripper sugardaddy teen webcam",
    "gambling": "bet bonus lottery lotto odds slot spin stake wetten win winner winning",
    "medicine": """
        ambien diet generic modafinil pharmacy phentermine pill prescription sildenafil steroid tadalafil tramadol vardenafil
        weightloss xanax""",
    "fraud": """
        cheap clickbait coupon crack cracked discount earn fake free freebie giveaway gratis hack hacked loan payday phishing
        pirate replica scam torrent""",
    "advertising": "ad ads adserver adtracker advert advertisement affiliate banner clicktrack popunder popup sponsor track tracker tracking",
}
#: Parts of longer names that reject an address if they stand in the host.
PARTS = ("bigtits", "camgirl", "camsex", "freeporn", "freesex", "gayporn", "hentai", "livesex", "onlinecasino", "casinoonline", "pornhub",
         "porno", "pornstar", "pornvid", "pokeronline", "sexcam", "sexchat", "sexvideo", "viagra", "xhamster", "xvideos", "xxxporn")
#: What may follow ``adult`` or ``sex`` on sites that are about something else.
HARMLESS_NEXT = ("care", "ed", "education", "health", "learner", "learners", "learning", "literacy", "nursing", "social-care")


def base_words(terms: Iterable[str]) -> dict[str, str]:
    """Each term with the word that it is a plural of, if that is a term too, or itself."""
    base = {}
    for term in sorted(terms, key=lambda t: (len(t), t)):
        for form in (term, *forms(term)):
            base.setdefault(form, base.get(term, term))
    return base


def forms(*texts: str) -> tuple[str, ...]:
    """The different words of the texts, and their plurals."""
    found = set()
    for word in " ".join(texts).split():
        found |= {word, word + "s"}
        if word.endswith(("s", "x", "z", "ch", "sh", "o")):
            found.add(word + "es")
        elif word.endswith("y"):
            found.add(word[:-1] + "ies")
    return tuple(sorted(found))
