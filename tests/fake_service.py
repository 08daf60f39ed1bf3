"""A fake REST service, injected as a transport function so crawl tests need no network."""

import json
import time
import uuid
from pathlib import Path
from urllib.parse import unquote

from dugout.sources.client import HttpClient
from dugout.sources.service import LiveService

BASE_URL = "https://service.invalid"


class FakeService:
    """Serves the URLs in ``listings``, times out on those in ``silent``, and logs every request."""

    def __init__(self, log_dir, listings, silent=()):
        self.log_dir = Path(log_dir)
        self.log_dir.mkdir()
        self.listings = listings
        self.silent = set(silent)

    def live(self, interval_seconds=0.01, wave_size=600):
        log_dir = self.log_dir
        listings = self.listings
        timeout_urls = self.silent

        def transport(full_url, timeout_seconds):
            url = unquote(full_url.removeprefix(BASE_URL))
            (log_dir / uuid.uuid4().hex).write_text(json.dumps([time.time(), url]))
            if url in timeout_urls:
                raise TimeoutError
            if url not in listings:
                return 404, "no such listing"
            return 200, json.dumps(
                {url.partition("?")[0].rpartition("/")[2]: listings[url]}
            )

        client = HttpClient(BASE_URL, interval_seconds, lanes=3, transport=transport)
        return LiveService(client, wave_size)

    @property
    def calls(self):
        """The URLs requested so far, in chronological order."""
        return [
            url
            for _, url in sorted(
                json.loads(f.read_text()) for f in self.log_dir.iterdir()
            )
        ]
