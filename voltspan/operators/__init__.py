"""DataFrame-to-DataFrame operators for meter readings, prices, quality and bills."""
