"""Jobs that extract labelled crops from font sheet archives and train a font classifier."""
