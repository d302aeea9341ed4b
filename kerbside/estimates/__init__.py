"""Low-cost approximate summaries of very large feeds, with documented error bounds."""
