"""Analytics over the mail table, each a function from DataFrames to a lazy DataFrame."""
