"""Protocol-buffer messages that the library exchanges, declared here and built by ``google.protobuf``.

Feature maps hold named lists of bytes, floats or integers; a sequence example adds named lists
of such features to a map.  In Python a feature is a pair (kind, values).
"""

from __future__ import annotations

from google.protobuf import descriptor_pb2, descriptor_pool, json_format, message_factory

Feature = tuple[str, list]


def _field(name: str, number: int, kind: str, repeated: bool = False, **more) -> dict:
    """A field of a message; ``kind`` is a scalar type or the name of another message."""
    scalar = f"TYPE_{kind.upper()}"
    known = scalar in descriptor_pb2.FieldDescriptorProto.Type.keys()
    shape = {"type": scalar} if known else {"type": "TYPE_MESSAGE", "typeName": kind}
    return {"name": name, "number": number, "label": "LABEL_REPEATED" if repeated else "LABEL_OPTIONAL"} | shape | more


def _map(message: str, field: str, values: str) -> dict:
    """A message whose one field maps names to ``values``."""
    entry = "".join(part.title() for part in field.split("_")) + "Entry"
    pair = {"name": entry, "field": [_field("key", 1, "string"), _field("value", 2, values)], "options": {"mapEntry": True}}
    return {"name": message, "field": [_field(field, 1, f"{message}.{entry}", repeated=True)], "nestedType": [pair]}


_KINDS = {"bytes": "BytesList", "float": "FloatList", "int64": "Int64List"}
_FILE = {
    "name": "tessera/messages.proto",
    "package": "tessera",
    "syntax": "proto3",
    "messageType": [
        {"name": "Person", "field": [_field("name", 1, "string"), _field("id", 2, "int32"), _field("email", 3, "string", repeated=True)]},
        *[{"name": name, "field": [_field("value", 1, kind, repeated=True)]} for kind, name in _KINDS.items()],
        {
            "name": "Feature",
            "field": [_field(kind, i, name, oneofIndex=0) for i, (kind, name) in enumerate(_KINDS.items(), 1)],
            "oneofDecl": [{"name": "kind"}],
        },
        _map("Features", "feature", "Feature"),
        {"name": "Example", "field": [_field("features", 1, "Features")]},
        {"name": "FeatureList", "field": [_field("feature", 1, "Feature", repeated=True)]},
        _map("FeatureLists", "feature_list", "FeatureList"),
        {"name": "SequenceExample", "field": [_field("context", 1, "Features"), _field("feature_lists", 2, "FeatureLists")]},
    ],
}
_POOL = descriptor_pool.DescriptorPool()
_POOL.Add(json_format.ParseDict(_FILE, descriptor_pb2.FileDescriptorProto()))


def _message(name: str):
    return message_factory.GetMessageClass(_POOL.FindMessageTypeByName(f"tessera.{name}"))


Person, Example, SequenceExample = _message("Person"), _message("Example"), _message("SequenceExample")


def _fill(message, feature: Feature) -> None:
    values = getattr(message, feature[0])
    values.SetInParent()  # an empty list keeps its kind
    values.value.extend(feature[1])


def _read(message) -> Feature:
    kind = message.WhichOneof("kind")
    return (kind, list(getattr(message, kind).value)) if kind else ("empty", [])


def encode_example(features: dict[str, Feature]) -> bytes:
    example = Example()
    for name, feature in features.items():
        _fill(example.features.feature[name], feature)
    return example.SerializeToString()


def decode_example(data: bytes) -> dict[str, Feature]:
    return {name: _read(feature) for name, feature in Example.FromString(data).features.feature.items()}


def encode_sequence_example(context: dict[str, Feature], lists: dict[str, list[Feature]]) -> bytes:
    example = SequenceExample()
    for name, feature in context.items():
        _fill(example.context.feature[name], feature)
    for name, steps in lists.items():
        target = example.feature_lists.feature_list[name]
        for step in steps:
            _fill(target.feature.add(), step)
    return example.SerializeToString()


def decode_sequence_example(data: bytes) -> tuple[dict[str, Feature], dict[str, list[Feature]]]:
    example = SequenceExample.FromString(data)
    context = {name: _read(feature) for name, feature in example.context.feature.items()}
    return context, {name: [_read(step) for step in steps.feature] for name, steps in example.feature_lists.feature_list.items()}
