"""Transform raw crawler output into a clean batch of vacancies."""
