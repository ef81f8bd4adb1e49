-- uses: star_events
@star_mart_of(star_events)
