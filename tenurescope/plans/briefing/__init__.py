"""Human-readable outputs: report cards, prompts, narratives and exit comment summaries."""
