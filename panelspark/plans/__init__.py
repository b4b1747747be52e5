"""Jobs that wire operators together over the tables of one data folder."""
