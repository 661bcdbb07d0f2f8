"""Gold marts. Each mart is a function that builds a DataFrame from the silver tables."""
