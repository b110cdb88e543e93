"""Web traffic: app requests, the proxy access log and the log archive."""
