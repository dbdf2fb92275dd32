"""The dashboard's fixed texts: card prefixes, share suffixes, titles and the
words that mask or stand in for missing details. They must read exactly so,
spaces included, for the cards and titles to match the dashboard."""

# Titles of the country, global and group views (a name goes between the parts).
COUNTRY_TITLE = "Terrorism Analysis in "
IN_COUNTRY = "Terror Attacks in "
BY_CITY = " by City"
BY_YEAR = " by Year"
GLOBAL_BY_CITY = "Terror Attacks Globally by City"
GLOBAL_BY_YEAR = "Terror Attacks Globally by Year"
GROUP_TITLE = " Analysis"
GROUP_BY_YEAR = " Deaths and Terror Attacks by Year"

# Deadliest-incident cards.
WORST_IN = "Deadliest Terror Attack in "
WORST_BY = "Deadliest Terror Attack by "
CITY_CARD = "City: "
DATE_CARD = " "
DEATHS_CARD = "Deaths: "

# Shares and the two leading attack types.
SHARE_SUFFIX = "% "
TOP_TWO_SUFFIX = "%"
TOP_TWO_JOIN = " Or "

# Details of the deadliest incident per country: a missing summary, and the
# mask over countries whose worst incident killed nobody.
NO_SUMMARY = "No Summary Available"
MASKED = "N/A"
