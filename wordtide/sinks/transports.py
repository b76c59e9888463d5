"""Bulk indexing requests, transports and client. This module runs on the executors."""

import hashlib
import json
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow.fs import FileSystem


@dataclass(frozen=True)
class BulkRequest:
    """Documents for one index, as ``(id, body)`` pairs."""

    index: str
    documents: tuple[tuple[str, str], ...]

    def payload(self) -> bytes:
        """Serialize the request as NDJSON, with an action line and a body line for each document.

        Valid JSON only allows raw line breaks between tokens, so they can safely be replaced with spaces.
        """
        lines = []
        for doc_id, body in self.documents:
            lines.append(json.dumps({"index": {"_index": self.index, "_id": doc_id}}))
            lines.append(body.replace("\r", " ").replace("\n", " "))
        return ("\n".join(lines) + "\n").encode()

    @property
    def request_id(self) -> str:
        """A deterministic content hash, so that retries can be identified."""
        return hashlib.sha256(
            json.dumps([self.index, self.documents]).encode()
        ).hexdigest()[:32]


Transport = Callable[[BulkRequest], None]
"""Delivers a request in full or raises. An ``OSError`` is treated as retryable."""


@dataclass(frozen=True)
class HttpTransport:
    """Posts to the ``_bulk`` endpoint of a search service. Replace ``send`` to add credentials or a proxy."""

    url: str
    timeout: float = 10
    send: Callable = urllib.request.urlopen

    def __call__(self, request: BulkRequest) -> None:
        headers = {"Content-Type": "application/x-ndjson; charset=UTF-8"}
        http_request = urllib.request.Request(
            f"{self.url.rstrip('/')}/_bulk", request.payload(), headers
        )
        with self.send(http_request, timeout=self.timeout) as response:
            response_body = json.load(response)
        if response_body["errors"]:
            failed_items = [
                item["index"]
                for item in response_body["items"]
                if "error" in item["index"]
            ]
            raise OSError(
                f"{request.index} refused {len(failed_items)} documents, such as {failed_items[:1]}"
            )


@dataclass(frozen=True)
class FolderTransport:
    """Writes each request to a file in a shared folder, as an offline substitute for a search service."""

    uri: str

    def __call__(self, request: BulkRequest) -> None:
        metadata = {
            "index_name": request.index,
            "request_id": request.request_id,
            "received": time.time_ns(),
        }
        # Parse ids from the payload a service would receive, but use the original bodies to preserve line breaks.
        lines = request.payload().decode().split("\n")
        bodies = [body for _, body in request.documents]
        if lines[1::2] != bodies and list(map(str.split, lines[1::2])) != list(
            map(str.split, bodies)
        ):
            raise ValueError(
                f"request {request.request_id} does not carry its documents"
            )
        ids = (json.loads(action)["index"]["_id"] for action in lines[:-1:2])
        records = (
            {**metadata, "id": doc_id, "body": body}
            for doc_id, body in zip(ids, bodies)
        )
        filesystem, folder = FileSystem.from_uri(self.uri)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(
                "".join(
                    json.dumps(record, ensure_ascii=False) + "\n" for record in records
                ).encode()
            )
        filesystem.move(
            temp_path, f"{folder}/{metadata['request_id']}-{metadata['received']}.json"
        )


@dataclass(frozen=True)
class BulkClient:
    """Batches documents into bulk requests and retries failures with exponential backoff."""

    transport: Transport
    request_size: int = 500
    attempts: int = 4
    first_pause: float = 0.5

    def deliver(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send batches of ``index_name, id, body`` and yield delivery receipts of ``index_name, id, request_id``."""
        for batch in batches:
            for index, documents in batch.groupby("index_name"):
                for start in range(0, len(documents), self.request_size):
                    chunk = documents.iloc[start : start + self.request_size]
                    request = BulkRequest(index, tuple(zip(chunk["id"], chunk["body"])))
                    self._send(request)
                    yield chunk[["index_name", "id"]].assign(
                        request_id=request.request_id
                    )

    def _send(self, request: BulkRequest) -> None:
        for attempt in range(self.attempts - 1):
            try:
                return self.transport(request)
            except OSError:
                time.sleep(self.first_pause * 2**attempt)
        return self.transport(request)
