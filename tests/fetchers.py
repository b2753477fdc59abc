"""In-process stand-ins for the metadata service, made up for the tests."""

import json


def parity_fetcher():
    def fetch(key, credential):
        rest = key[1:]
        found = rest.isdigit() and int(rest) % 2 == 1
        items = [{"kind": "youtube#video", "etag": "e", "id": key, "snippet": {"title": key}}] if found else []
        return 200, None, json.dumps({"kind": "youtube#videoListResponse", "etag": "x", "items": items})
    return fetch


def rejecting_fetcher():
    def fetch(key, credential):
        return 403, None, '{"error": {"code": 403, "message": "quotaExceeded"}}'
    return fetch


def credential_echo_fetcher():
    """Answers every key with one item whose etag names the credential used (made up for the tests)."""
    def fetch(key, credential):
        item = {"kind": "youtube#video", "etag": credential, "id": key, "snippet": {"title": key}}
        return 200, None, json.dumps({"kind": "youtube#videoListResponse", "etag": "x", "items": [item]})
    return fetch
