"""Models trained on the catalog: tags, prices, reception, hardware segments and similar titles."""
