"""Daily sticker sales by country, store and product."""
