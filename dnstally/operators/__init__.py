"""DataFrame-to-DataFrame operators of the DNS count job and its reports."""
