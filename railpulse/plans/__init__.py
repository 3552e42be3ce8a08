"""Plans: the layer builds (stage, bronze, silver, gold), measures, history and refresh jobs."""
