"""DataFrame-to-DataFrame operators over landed pages, panels and the dashboard view."""
