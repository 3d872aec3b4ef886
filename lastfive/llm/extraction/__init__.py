"""Extract the main text of web pages by classifying their blocks."""
