"""Feed health reports: client payload audits, message loss and store consistency."""
